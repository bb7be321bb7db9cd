SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, ratecodeid, pulocationid, dolocationid, payment_type, fare_amount,
       tip_amount, tolls_amount, total_amount, hundredths / 100 AS trip_duration_minutes
FROM clean_trips
