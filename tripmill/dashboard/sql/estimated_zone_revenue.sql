SELECT *, (rank() OVER (PARTITION BY pickup_month ORDER BY est_revenue DESC))::INTEGER AS month_rank
FROM (
    SELECT pickup_month, zone_id, sum(trip_count)::BIGINT AS trips,
           sum(trip_count * avg_fare_amount::DECIMAL(24, 2))::DECIMAL(28, 2) AS est_revenue
    FROM usable_hours
    WHERE avg_fare_amount IS NOT NULL
    GROUP BY ALL
)
