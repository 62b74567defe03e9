-- Groups of trips equal in all but trip_id and source_file.
SELECT min(trip_id) AS first_trip_id, count(*) AS copies, CAST(count(DISTINCT source_file) AS INT) AS files
FROM trip_records
GROUP BY vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id,
         do_location_id, ratecode_id, store_and_fwd_flag, payment_type, fare_amount, tip_amount, tolls_amount,
         congestion_surcharge, total_amount
HAVING count(*) >= 2
