-- Replay events per hour with the running total.
WITH h AS (SELECT date_trunc('hour', pickup_datetime) AS hour, count(*) AS events FROM trip_records
           WHERE pickup_datetime IS NOT NULL AND pu_location_id BETWEEN 1 AND 263 GROUP BY 1)
SELECT hour, events, sum(events) OVER (ORDER BY hour ROWS UNBOUNDED PRECEDING) AS published FROM h
