SELECT pulocationid, dolocationid, count(*) AS trips,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 9 + 9) // 10] AS p90_seconds,
       list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare
FROM clean_trips
GROUP BY pulocationid, dolocationid
