WITH pickups AS (
    SELECT vendorid, tpep_pickup_datetime AS pickup
    FROM raw_trips WHERE vendorid IS NOT NULL AND year(tpep_pickup_datetime) = 2016
), gaps AS (
    SELECT vendorid, lag(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_start,
           pickup AS gap_end
    FROM pickups
    QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM pickups
        WHERE pickups.vendorid <> gaps.vendorid AND pickup > gap_start AND pickup < gap_end)
           AS other_vendor_rows
FROM gaps
