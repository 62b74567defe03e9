-- Serving record per zone at its latest clean hour before the range end.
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
counts AS (SELECT zone_id, date_trunc('hour', pickup_datetime) AS h, count(*) AS c FROM clean, rng
           WHERE date_trunc('hour', pickup_datetime) < rng.e GROUP BY 1, 2),
b AS (SELECT zone_id, max(h) AS bucket FROM counts GROUP BY 1),
hist AS (SELECT b.zone_id, b.bucket, CAST(datediff('hour', counts.h, b.bucket) AS INT) AS n, counts.c
         FROM b JOIN counts ON counts.zone_id = b.zone_id AND counts.h < b.bucket
                             AND counts.h >= b.bucket - INTERVAL 168 HOUR),
s AS (SELECT b.zone_id, b.bucket,
        coalesce(sum(c) FILTER (WHERE n = 1), 0) AS lag_1, coalesce(sum(c) FILTER (WHERE n = 2), 0) AS lag_2,
        coalesce(sum(c) FILTER (WHERE n = 3), 0) AS lag_3, coalesce(sum(c) FILTER (WHERE n = 4), 0) AS lag_4,
        coalesce(sum(c) FILTER (WHERE n = 5), 0) AS lag_5, coalesce(sum(c) FILTER (WHERE n = 6), 0) AS lag_6,
        coalesce(sum(c) FILTER (WHERE n = 12), 0) AS lag_12, coalesce(sum(c) FILTER (WHERE n = 168), 0) AS lag_168,
        coalesce(sum(c) FILTER (WHERE n <= 3), 0) / 3.0 AS rolling_mean_3,
        coalesce(sum(c) FILTER (WHERE n <= 6), 0) / 6.0 AS rolling_mean_6,
        coalesce(sum(c) FILTER (WHERE n <= 12), 0) / 12.0 AS rolling_mean_12
      FROM b LEFT JOIN hist USING (zone_id) GROUP BY b.zone_id, b.bucket)
SELECT zone_id, bucket, CAST(hour(bucket) AS INT) AS hour_of_day, CAST(isodow(bucket) - 1 AS INT) AS day_of_week,
       CAST(isodow(bucket) >= 6 AS INT) AS is_weekend,
       CAST(lag_1 AS BIGINT) AS lag_1, CAST(lag_2 AS BIGINT) AS lag_2, CAST(lag_3 AS BIGINT) AS lag_3,
       CAST(lag_4 AS BIGINT) AS lag_4, CAST(lag_5 AS BIGINT) AS lag_5, CAST(lag_6 AS BIGINT) AS lag_6,
       CAST(lag_12 AS BIGINT) AS lag_12, CAST(lag_168 AS BIGINT) AS lag_168,
       rolling_mean_3, rolling_mean_6, rolling_mean_12,
       sqrt(((lag_1 - rolling_mean_6) ^ 2 + (lag_2 - rolling_mean_6) ^ 2 + (lag_3 - rolling_mean_6) ^ 2
           + (lag_4 - rolling_mean_6) ^ 2 + (lag_5 - rolling_mean_6) ^ 2 + (lag_6 - rolling_mean_6) ^ 2) / 5) AS rolling_std_6,
       sin(hour(bucket) * 2 * pi() / 24) AS hour_sin, cos(hour(bucket) * 2 * pi() / 24) AS hour_cos
FROM s
