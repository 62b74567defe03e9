-- Events arriving after a later hour of the same zone opened.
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
          LEFT JOIN credit ON credit.zone_id = fin.zone_id AND credit.credited = fin.open_bucket - s.n * INTERVAL 1 HOUR)
SELECT zone_id, events, late_events, max_late_hours FROM fin
