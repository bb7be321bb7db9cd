WITH pairs AS (
    SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS previous_month,
           count(*) AS trips, lag(count(*)) OVER (ORDER BY source_month) AS previous_trips
    FROM clean_trips GROUP BY source_month
    QUALIFY previous_month IS NOT NULL
), readings AS (
    SELECT source_month AS file, measure, value, count(*) AS size
    FROM (SELECT source_month, fare_amount, trip_distance, seconds::DOUBLE AS duration
          FROM clean_trips)
    UNPIVOT (value FOR measure IN (fare_amount, trip_distance, duration))
    GROUP BY ALL
), gaps AS (
    SELECT source_month, measure, previous_month, trips, previous_trips,
           sum(CASE WHEN file = source_month THEN size ELSE 0 END) OVER up_to / trips
           - sum(CASE WHEN file = previous_month THEN size ELSE 0 END) OVER up_to / previous_trips
               AS gap
    FROM pairs JOIN readings ON file IN (source_month, previous_month)
    WINDOW up_to AS (PARTITION BY source_month, measure ORDER BY value)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS max_gap FROM gaps GROUP BY ALL
