WITH days AS (
    SELECT pickup_datetime::DATE AS day, sum(trip_count)::BIGINT AS total
    FROM usable_hours GROUP BY ALL
), levels AS (
    SELECT own.day, least(own.total, coalesce(max(other.total), 0)) AS level
    FROM days own LEFT JOIN days other ON abs(own.day - other.day) BETWEEN 1 AND 35
    GROUP BY own.day, own.total
), service AS (
    SELECT min(day) AS opening, max(day) AS closing FROM levels
    WHERE level > 0 AND 100 * level >= (SELECT quantile_cont(level::DOUBLE, 0.99) FROM levels)
), marked AS (
    SELECT days.*, coalesce(day NOT BETWEEN opening - 35 AND closing + 35, false) AS is_stray
    FROM days, service
), judged AS (
    SELECT day AS pickup_date, max(total) AS trips
    FROM (
        SELECT day, total FROM marked WHERE NOT is_stray
        UNION ALL
        SELECT unnest(generate_series(opening, closing, INTERVAL 1 DAY))::DATE, 0 FROM service
    )
    GROUP BY day
), compared AS (
    SELECT pickup_date, trips, median(total::DOUBLE) AS usual_trips
    FROM (
        FROM judged LEFT JOIN marked
          ON NOT is_stray AND day <> pickup_date AND dayofweek(day) = dayofweek(pickup_date)
        QUALIFY row_number() OVER (
            PARTITION BY pickup_date, day < pickup_date ORDER BY abs(day - pickup_date)
        ) <= 5
    )
    GROUP BY ALL
)
SELECT *, CASE WHEN trips = 0 THEN 'missing' WHEN trips < usual_trips THEN 'low' ELSE 'high' END
              AS finding
FROM compared
WHERE trips = 0 OR abs(trips - usual_trips) * 100 > usual_trips * 40
UNION ALL
SELECT day, total, NULL, 'stray' FROM marked WHERE is_stray
