SELECT *, coalesce(sum(trips) OVER (
    PARTITION BY zone_id ORDER BY pickup_hour
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
), 0)::BIGINT AS prior_trips
FROM (SELECT pulocationid AS zone_id, pickup_hour, count(*) AS trips FROM clean_trips GROUP BY ALL)
QUALIFY trips >= 5 AND 6 * trips > prior_trips
