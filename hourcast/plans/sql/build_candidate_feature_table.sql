-- Feature table plus a 24-hour lag.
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
f AS (
  SELECT zone_id, time_bucket, trip_count,
    CAST(hour(time_bucket) AS INT) AS hour_of_day, CAST(isodow(time_bucket) AS INT) AS day_of_week,
    isodow(time_bucket) >= 5 AS is_weekend,
    lag(trip_count, 1) OVER w AS lag_1, lag(trip_count, 2) OVER w AS lag_2, lag(trip_count, 3) OVER w AS lag_3,
    lag(trip_count, 6) OVER w AS lag_6, lag(trip_count, 12) OVER w AS lag_12, lag(trip_count, 168) OVER w AS lag_168,
    CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
         THEN avg(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS rolling_mean_3,
    CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
         THEN avg(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS rolling_mean_6,
    CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) = 12
         THEN avg(trip_count) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS rolling_mean_12,
    CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
         THEN stddev_samp(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS rolling_std_6,
    sin(hour(time_bucket) * 2 * pi() / 24) AS hour_sin, cos(hour(time_bucket) * 2 * pi() / 24) AS hour_cos,
    lag(trip_count, 24) OVER w AS lag_24
  FROM panel WINDOW w AS (PARTITION BY zone_id ORDER BY time_bucket)),
features AS (SELECT * EXCLUDE (lag_24) FROM f WHERE lag_168 IS NOT NULL),
candidates AS (SELECT * FROM f WHERE lag_168 IS NOT NULL)
SELECT * FROM candidates
