WITH calendar AS (
    SELECT zone_id, DATE '2016-01-01' + unnest(range(366))::INTEGER AS pickup_date FROM zones
), counted AS (
    SELECT pulocationid AS zone_id, pickup_hour::DATE AS pickup_date, count(*) AS total
    FROM clean_trips GROUP BY ALL
)
SELECT zone_id, pickup_date, coalesce(total, 0) AS trips,
       avg(trips) OVER (PARTITION BY zone_id ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_7d,
       (sum(trips) OVER (PARTITION BY zone_id ORDER BY pickup_date))::BIGINT AS year_to_date
FROM calendar LEFT JOIN counted USING (zone_id, pickup_date)
