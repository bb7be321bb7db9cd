WITH hours AS (
    SELECT zone_id, pickup_hour, sum(trip_count) AS trips FROM usable_hours GROUP BY ALL
), usual AS (
    SELECT zone_id, count(*) AS n, sum(trips) AS total, sum(trips * trips) AS squares,
           avg(trips) AS zone_mean, stddev_pop(trips) AS zone_stddev
    FROM hours GROUP BY ALL
)
SELECT zone_id, pickup_hour, trips::BIGINT AS trips, zone_mean, zone_stddev,
       (trips - zone_mean) / zone_stddev AS z_score
FROM hours JOIN usual USING (zone_id)
WHERE n * trips > total
  AND (n * trips - total) * (n * trips - total) > 9 * (n * squares - total * total)
