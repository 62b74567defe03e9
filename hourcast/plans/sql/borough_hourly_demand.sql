-- Hourly pickups per borough.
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
counts AS (SELECT zone_id, date_trunc('hour', pickup_datetime) AS time_bucket, count(*) AS trip_count FROM clean GROUP BY 1, 2)
SELECT z.borough, c.time_bucket, sum(c.trip_count) AS trips, count(*) AS zones
FROM counts c LEFT JOIN taxi_zones z ON z.location_id = c.zone_id
GROUP BY 1, 2
