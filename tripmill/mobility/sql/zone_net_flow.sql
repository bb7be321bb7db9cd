SELECT *, dropoffs - pickups AS net_arrivals,
       (sum(dropoffs - pickups) OVER (
           PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start
       ))::BIGINT AS day_balance
FROM (
    SELECT zone_id, hour_start, count(*) FILTER (leaves) AS pickups,
           count(*) FILTER (NOT leaves) AS dropoffs
    FROM (
        SELECT pulocationid AS zone_id, pickup_hour AS hour_start, true AS leaves FROM clean_trips
        UNION ALL
        SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), false FROM clean_trips
    )
    GROUP BY ALL
)
