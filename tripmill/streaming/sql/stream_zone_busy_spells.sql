WITH instants AS (
    SELECT pulocationid AS zone_id, tpep_pickup_datetime AS pickup, count(*) AS size
    FROM clean_trips GROUP BY ALL
), marked AS (
    SELECT *, pickup > lag(pickup) OVER (PARTITION BY zone_id ORDER BY pickup) + INTERVAL 15 MINUTE
              AS breaks
    FROM instants
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY zone_id ORDER BY pickup) AS spell
    FROM marked
)
SELECT zone_id, min(pickup) AS spell_start, max(pickup) AS spell_end, sum(size)::BIGINT AS trips
FROM numbered
GROUP BY zone_id, spell
