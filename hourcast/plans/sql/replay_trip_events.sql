-- Replay messages, one per valid trip.
SELECT CAST(pu_location_id AS INT) AS zone_id, pickup_datetime AS event_time, date_trunc('hour', pickup_datetime) AS hour,
       '{"zone_id": ' || CAST(pu_location_id AS VARCHAR) || ', "timestamp": "' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN microsecond(pickup_datetime) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(pickup_datetime) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || '"}' AS payload
FROM trip_records WHERE pickup_datetime IS NOT NULL AND pu_location_id BETWEEN 1 AND 263
