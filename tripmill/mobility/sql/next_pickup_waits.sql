WITH dropoffs AS (
    SELECT dolocationid AS zone_id, date_trunc('second', tpep_dropoff_datetime) AS dropped_off
    FROM clean_trips
), pickups AS (
    SELECT pulocationid, date_trunc('second', tpep_pickup_datetime) AS picked_up
    FROM clean_trips
)
SELECT zone_id, hour(dropped_off)::INTEGER AS hour_of_day, count(*) AS dropoffs,
       count(*) - count(picked_up) AS unmatched_dropoffs,
       avg(date_diff('second', dropped_off, picked_up)) AS mean_wait_seconds,
       max(date_diff('second', dropped_off, picked_up)) AS longest_wait_seconds
FROM dropoffs ASOF LEFT JOIN pickups ON zone_id = pulocationid AND dropped_off <= picked_up
GROUP BY ALL
