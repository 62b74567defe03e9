-- Rows per first broken cleaning rule.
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
r AS (
  SELECT CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_time'
              WHEN pu_location_id IS NULL THEN 'null_zone'
              WHEN pu_location_id NOT BETWEEN 1 AND 263 THEN 'zone_out_of_range'
              WHEN pickup_datetime < rng.s OR pickup_datetime > rng.e THEN 'time_out_of_range'
              ELSE 'kept' END AS reason
  FROM trip_records, rng),
k(reason) AS (VALUES ('null_pickup_time'), ('null_zone'), ('zone_out_of_range'), ('time_out_of_range'), ('kept'))
SELECT k.reason, count(r.reason) AS row_count FROM k LEFT JOIN r ON k.reason = r.reason GROUP BY k.reason
