SELECT borough, window_start, count(*) AS trips, sum(fare_to_cents)::DECIMAL(28, 2) AS fare_total
FROM (
    SELECT borough, fare_to_cents,
           pickup_hour + to_minutes(15 * (minute(tpep_pickup_datetime) // 15 - unnest(range(4))))
               AS window_start
    FROM clean_trips LEFT JOIN zones ON zone_id = pulocationid
)
GROUP BY ALL
