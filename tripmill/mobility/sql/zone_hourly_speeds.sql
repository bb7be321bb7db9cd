WITH judged AS (
    SELECT pulocationid AS zone_id, hour(pickup_hour)::INTEGER AS hour_of_day, trip_distance,
           seconds / 3600 AS hours, 45 * exact_distance <= seconds AS plausible
    FROM clean_trips
), all_day AS (
    SELECT zone_id, sum(trip_distance) / sum(hours) AS zone_mph
    FROM judged WHERE plausible GROUP BY ALL
)
SELECT zone_id, hour_of_day, count(*) FILTER (plausible) AS trips,
       count(*) FILTER (NOT plausible) AS implausible_trips,
       sum(trip_distance) FILTER (plausible) / sum(hours) FILTER (plausible) AS mph,
       mph / any_value(zone_mph) AS relative_speed
FROM judged LEFT JOIN all_day USING (zone_id)
GROUP BY zone_id, hour_of_day
