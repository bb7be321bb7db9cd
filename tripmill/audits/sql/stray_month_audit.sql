WITH cells AS (
    SELECT source_month, pulocationid, pickup_hour, strftime(pickup_hour, '%Y-%m') AS pickup_month,
           count(*) AS trips
    FROM clean_trips GROUP BY ALL
), strays AS (
    SELECT *, EXISTS (
        SELECT 1 FROM cells other
        WHERE other.pulocationid = cells.pulocationid AND other.pickup_hour = cells.pickup_hour
          AND other.source_month <> cells.source_month
    ) AS is_shared
    FROM cells
    WHERE pickup_month <> source_month
)
SELECT source_month, pickup_month,
       CASE WHEN pickup_month < source_month THEN 'late' ELSE 'early' END AS direction,
       sum(trips)::BIGINT AS trips, count(*) AS zone_hours,
       count(*) FILTER (is_shared) AS shared_zone_hours,
       pickup_month > source_month AND pickup_month IN (SELECT source_month FROM raw_trips)
           AS lost_in_order
FROM strays
GROUP BY source_month, pickup_month
