WITH totals AS (
    SELECT zone_id, pickup_hour, sum(trip_count) AS trips, count(*) AS merged_rows,
           sum(trip_count * (avg_fare_amount * 100)::HUGEINT) AS fare,
           sum(trip_count) FILTER (avg_fare_amount IS NOT NULL) AS fare_trips,
           sum(trip_count * (avg_trip_distance * 100)::HUGEINT) AS miles,
           sum(trip_count) FILTER (avg_trip_distance IS NOT NULL) AS miles_trips,
           sum(trip_count * avg_trip_duration::HUGEINT) AS duration,
           sum(trip_count) FILTER (avg_trip_duration IS NOT NULL) AS duration_trips
    FROM (SELECT DISTINCT * FROM usable_hours)
    GROUP BY ALL
)
SELECT zone_id, pickup_hour AS pickup_datetime, trips::BIGINT AS trip_count,
       (sign(fare) * ((2 * abs(fare) + fare_trips) // (2 * fare_trips)) / 100)::DECIMAL(10, 2)
           AS avg_fare_amount,
       (sign(miles) * ((2 * abs(miles) + miles_trips) // (2 * miles_trips)) / 100)::DECIMAL(10, 2)
           AS avg_trip_distance,
       round_even(duration / duration_trips, 0)::INTEGER AS avg_trip_duration,
       merged_rows
FROM totals
