WITH hours AS (
    SELECT hour_start, count(*) AS active_trips
    FROM (
        SELECT unnest(range(pickup_hour, tpep_dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
        FROM clean_trips
    )
    GROUP BY ALL
), levels AS (
    SELECT instant, date_trunc('hour', instant) AS hour_start,
           (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM (
        SELECT tpep_pickup_datetime AS instant, 1 AS change FROM clean_trips
        UNION ALL SELECT tpep_dropoff_datetime, -1 FROM clean_trips
        UNION ALL SELECT hour_start, 0 FROM hours
    )
    GROUP BY instant
)
SELECT hour_start, active_trips, under_way AS peak_trips, instant AS peak_at
FROM hours JOIN levels USING (hour_start)
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY under_way DESC, instant) = 1
