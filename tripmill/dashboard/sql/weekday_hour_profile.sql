SELECT zone_id, isodow(pickup_datetime)::INTEGER AS weekday,
       hour(pickup_datetime)::INTEGER AS hour_of_day,
       sum(trip_count)::BIGINT AS trips, count(DISTINCT pickup_datetime::DATE) AS days_seen,
       sum(trip_count * avg_fare_amount::DOUBLE)
           / sum(trip_count) FILTER (avg_fare_amount IS NOT NULL) AS mean_fare,
       sum(trip_count * avg_trip_distance::DOUBLE)
           / sum(trip_count) FILTER (avg_trip_distance IS NOT NULL) AS mean_distance,
       sum(trip_count * avg_trip_duration::DOUBLE)
           / sum(trip_count) FILTER (avg_trip_duration IS NOT NULL) AS mean_duration
FROM usable_hours
GROUP BY ALL
