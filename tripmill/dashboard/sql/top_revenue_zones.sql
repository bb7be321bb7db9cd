SELECT (row_number() OVER (ORDER BY revenue DESC, zone_id))::INTEGER AS place,
       zone_id, zone_name, borough, trips, revenue
FROM (
    SELECT pulocationid AS zone_id, count(*) AS trips,
           sum(total_to_cents)::DECIMAL(28, 2) AS revenue
    FROM clean_trips GROUP BY ALL
) LEFT JOIN zones USING (zone_id)
QUALIFY place <= 10
