-- Messages that do not decode into a zone and a real instant.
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
rej AS (SELECT event_seq, payload FROM dec WHERE zone_id IS NULL OR ts IS NULL)
SELECT * FROM rej
