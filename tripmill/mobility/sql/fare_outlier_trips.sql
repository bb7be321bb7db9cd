WITH quartiles AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list(fare_to_cents ORDER BY fare_to_cents)[(count(*) + 3) // 4] AS q1,
           list(fare_to_cents ORDER BY fare_to_cents)[(3 * count(*) + 3) // 4] AS q3
    FROM clean_trips
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 10
)
SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
       dolocationid, trip_distance, fare_to_cents AS fare,
       (q3 + 3 * (q3 - q1))::DECIMAL(10, 2) AS upper_fence, route_trips
FROM clean_trips JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare > upper_fence
