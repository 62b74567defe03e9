-- Nine valid zones with the highest mean of the last six closed hours.
WITH v AS (SELECT event_seq, payload, CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS v FROM trip_events),
o AS (SELECT event_seq, payload, CASE WHEN json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS j FROM v),
d AS (SELECT event_seq, payload, json_extract_string(j, '$.zone_id') AS zt, json_extract_string(j, '$.timestamp') AS tt FROM o),
dec AS (
  SELECT event_seq, payload,
         CASE WHEN regexp_matches(zt, '^[+-]?[0-9]+$') THEN TRY_CAST(zt AS INT) END AS zone_id,
         CASE WHEN regexp_matches(tt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$')
              THEN TRY_CAST(replace(tt, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM d),
acc AS (SELECT event_seq, zone_id, ts, date_trunc('hour', ts) AS hour FROM dec WHERE zone_id IS NOT NULL AND ts IS NOT NULL),
rej AS (SELECT event_seq, payload FROM dec WHERE zone_id IS NULL OR ts IS NULL),
run AS (SELECT *, max(hour) OVER (PARTITION BY zone_id ORDER BY event_seq ROWS UNBOUNDED PRECEDING) AS credited,
               max(hour) OVER (PARTITION BY zone_id ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM acc),
fin AS (SELECT zone_id, max(hour) AS open_bucket, arg_max(hour, event_seq) AS bucket, count(*) AS events,
               count(*) FILTER (WHERE hour < prev) AS late_events,
               coalesce(max(datediff('hour', hour, prev)) FILTER (WHERE hour < prev), 0) AS max_late_hours
        FROM run GROUP BY zone_id),
credit AS (SELECT zone_id, credited, count(*) AS c FROM run GROUP BY 1, 2),
slots AS (SELECT fin.zone_id, s.n, coalesce(credit.c, 0) AS c
          FROM fin CROSS JOIN (SELECT unnest(range(1, 169)) AS n) s
          LEFT JOIN credit ON credit.zone_id = fin.zone_id AND credit.credited = fin.open_bucket - s.n * INTERVAL 1 HOUR),
lv AS (
  SELECT fin.zone_id, fin.bucket,
    sum(c) FILTER (WHERE n = 1) AS lag_1, sum(c) FILTER (WHERE n = 2) AS lag_2, sum(c) FILTER (WHERE n = 3) AS lag_3,
    sum(c) FILTER (WHERE n = 4) AS lag_4, sum(c) FILTER (WHERE n = 5) AS lag_5, sum(c) FILTER (WHERE n = 6) AS lag_6,
    sum(c) FILTER (WHERE n = 12) AS lag_12, sum(c) FILTER (WHERE n = 168) AS lag_168,
    sum(c) FILTER (WHERE n <= 3) / 3.0 AS rolling_mean_3, sum(c) FILTER (WHERE n <= 6) / 6.0 AS rolling_mean_6,
    sum(c) FILTER (WHERE n <= 12) / 12.0 AS rolling_mean_12, stddev_samp(c) FILTER (WHERE n <= 6) AS rolling_std_6
  FROM fin JOIN slots USING (zone_id) GROUP BY fin.zone_id, fin.bucket),
snap AS (
  SELECT zone_id, bucket, CAST(hour(bucket) AS INT) AS hour_of_day, CAST(isodow(bucket) - 1 AS INT) AS day_of_week,
         CAST(isodow(bucket) >= 6 AS INT) AS is_weekend,
         CAST(lag_1 AS BIGINT) AS lag_1, CAST(lag_2 AS BIGINT) AS lag_2, CAST(lag_3 AS BIGINT) AS lag_3,
         CAST(lag_4 AS BIGINT) AS lag_4, CAST(lag_5 AS BIGINT) AS lag_5, CAST(lag_6 AS BIGINT) AS lag_6,
         CAST(lag_12 AS BIGINT) AS lag_12, CAST(lag_168 AS BIGINT) AS lag_168,
         rolling_mean_3, rolling_mean_6, rolling_mean_12, rolling_std_6,
         sin(hour(bucket) * 2 * pi() / 24) AS hour_sin, cos(hour(bucket) * 2 * pi() / 24) AS hour_cos
  FROM lv),
top AS (SELECT zone_id, (lag_1 + lag_2 + lag_3 + lag_4 + lag_5 + lag_6) / 6.0 AS recent_avg FROM snap
        WHERE zone_id BETWEEN 1 AND 263 ORDER BY recent_avg DESC, zone_id LIMIT 9)
SELECT top.zone_id, recent_avg, z.zone_name AS label FROM top JOIN taxi_zones z ON z.location_id = top.zone_id
