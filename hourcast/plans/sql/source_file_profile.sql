-- Per delivered file: rows, clean rows, rows outside the stated month, pickup bounds.
WITH m AS (
  SELECT DISTINCT make_date(CAST(regexp_extract(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS INT),
                            CAST(regexp_extract(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS INT), 1) AS m
  FROM trip_records WHERE regexp_matches(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$')),
rng AS (SELECT CAST(min(m) AS TIMESTAMP) AS s, CAST(max(m) + INTERVAL 1 MONTH AS TIMESTAMP) AS e FROM m),
clean AS (
  SELECT trip_id, CAST(pu_location_id AS INT) AS zone_id, pickup_datetime
  FROM trip_records, rng
  WHERE pickup_datetime IS NOT NULL AND pu_location_id BETWEEN 1 AND 263
    AND pickup_datetime BETWEEN rng.s AND rng.e),
fm AS (SELECT source_file,
              CASE WHEN regexp_matches(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$')
                   THEN make_date(CAST(regexp_extract(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS INT),
                                  CAST(regexp_extract(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS INT), 1) END AS m
       FROM (SELECT DISTINCT source_file FROM trip_records))
SELECT t.source_file, count(*) AS rows,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND pu_location_id BETWEEN 1 AND 263
                        AND pickup_datetime BETWEEN rng.s AND rng.e) AS clean_rows,
       CASE WHEN any_value(fm.m) IS NOT NULL THEN count(*) FILTER (WHERE pickup_datetime IS NOT NULL
            AND (pickup_datetime < CAST(fm.m AS TIMESTAMP) OR pickup_datetime >= CAST(fm.m + INTERVAL 1 MONTH AS TIMESTAMP))) END AS outside_month,
       min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup
FROM trip_records t JOIN fm USING (source_file), rng
GROUP BY t.source_file, fm.m
