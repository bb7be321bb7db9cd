SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
       dolocationid, passenger_count, trip_distance, fare_amount, total_amount, failed_rules
FROM rule_results
WHERE len(failed_rules) > 0
