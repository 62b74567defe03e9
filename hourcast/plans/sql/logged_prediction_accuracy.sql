-- Logged predictions against the panel's counts per zone.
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
counts AS (SELECT zone_id, date_trunc('hour', pickup_datetime) AS time_bucket, count(*) AS trip_count FROM clean GROUP BY 1, 2),
grid AS (SELECT z.zone_id, g.time_bucket
         FROM (SELECT DISTINCT zone_id FROM clean) z,
              (SELECT unnest(generate_series(rng.s, rng.e - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS time_bucket FROM rng) g),
panel AS (SELECT grid.zone_id, grid.time_bucket, coalesce(counts.trip_count, 0) AS trip_count
          FROM grid LEFT JOIN counts USING (zone_id, time_bucket)),
pb AS (SELECT zone_id, bucket, arg_max(predicted_trip_count, (batch_id, log_id)) AS p FROM prediction_log GROUP BY 1, 2)
SELECT pb.zone_id, count(*) AS pairs, sqrt(avg((p - trip_count) ^ 2)) AS rmse, avg(abs(p - trip_count)) AS mae,
       100 * avg(CASE WHEN trip_count > 0 THEN abs(p - trip_count) / trip_count END) AS mape
FROM pb JOIN panel ON panel.zone_id = pb.zone_id AND panel.time_bucket = pb.bucket
GROUP BY pb.zone_id
