SELECT *, trips / sum(trips) OVER () AS share,
       (rank() OVER (ORDER BY trips DESC))::INTEGER AS peak_rank
FROM (
    SELECT hour(pickup_datetime)::INTEGER AS hour_of_day, sum(trip_count)::BIGINT AS trips
    FROM usable_hours GROUP BY ALL
)
