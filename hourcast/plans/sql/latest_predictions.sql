-- Newest prediction per zone.
SELECT zone_id, arg_max(batch_id, (batch_id, log_id)) AS batch_id, arg_max(bucket, (batch_id, log_id)) AS bucket,
       arg_max(predicted_trip_count, (batch_id, log_id)) AS predicted_trip_count
FROM prediction_log GROUP BY zone_id
