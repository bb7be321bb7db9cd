-- The same figures in the warehouse's types.
SELECT source_month, zone_id, pickup_datetime, trip_count::INTEGER AS trip_count,
       avg_fare_amount::DECIMAL(10, 2) AS avg_fare_amount,
       avg_trip_distance::DECIMAL(10, 2) AS avg_trip_distance,
       round_even(avg_trip_duration, 0)::INTEGER AS avg_trip_duration
FROM hour_figures
