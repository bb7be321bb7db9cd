-- Figures per zone and hour: for each file, and, with a null source_month, across all files.
SELECT source_month, zone_id, pickup_datetime, trip_count,
       (2 * fare + units) // (2 * units) / 100 AS avg_fare_amount,
       (2 * distance + units) // (2 * units) / 100 AS avg_trip_distance,
       (2 * duration + trip_count) // (2 * trip_count) / 100 AS avg_trip_duration
FROM (
    SELECT source_month, pulocationid AS zone_id, pickup_hour AS pickup_datetime,
           count(*) AS trip_count, count(*)::HUGEINT * 1000000000000000000 AS units,
           sum(fare_units) AS fare, sum(distance_units) AS distance, sum(hundredths) AS duration
    FROM clean_trips
    GROUP BY pulocationid, pickup_hour, ROLLUP (source_month)
)
