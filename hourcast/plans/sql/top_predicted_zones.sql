-- Thirty valid zones with the highest current prediction.
WITH l AS (SELECT zone_id, arg_max(predicted_trip_count, (batch_id, log_id)) AS p FROM prediction_log GROUP BY zone_id),
t AS (SELECT zone_id, p FROM l WHERE zone_id BETWEEN 1 AND 263 ORDER BY p DESC, zone_id LIMIT 30)
SELECT CAST(row_number() OVER (ORDER BY p DESC, t.zone_id) AS INT) AS rank, t.zone_id, p AS predicted_trip_count,
       coalesce(z.zone_name, CAST(t.zone_id AS VARCHAR)) AS label
FROM t LEFT JOIN taxi_zones z ON z.location_id = t.zone_id
