-- Newest prediction per zone and hour, eight latest hours per zone.
WITH pb AS (SELECT zone_id, bucket, arg_max(predicted_trip_count, (batch_id, log_id)) AS predicted
            FROM prediction_log GROUP BY zone_id, bucket),
hist AS (SELECT zone_id, bucket, predicted FROM pb QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY bucket DESC) <= 8)
SELECT * FROM hist
