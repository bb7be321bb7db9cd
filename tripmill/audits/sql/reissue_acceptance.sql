WITH judged AS (
    SELECT source_month, is_new,
           CASE WHEN pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                 AND passenger_count > 0 AND passenger_count <= 6
                 AND trip_distance > 0 AND trip_distance < 100
                 AND fare_amount > 0 AND fare_amount < 500
                 AND total_amount > 0 AND total_amount < 500
                 AND epoch_us(tpep_dropoff_datetime) // 1000000
                     - epoch_us(tpep_pickup_datetime) // 1000000 BETWEEN 60 AND 10800
                THEN round(total_amount::VARCHAR::DECIMAL(38, 20), 2) END AS clean_total
    FROM (
        SELECT *, false AS is_new FROM raw_trips
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM reissued_trips
    )
), months AS (
    SELECT source_month,
           count(*) FILTER (NOT is_new) AS old_rows,
           count(clean_total) FILTER (NOT is_new) AS old_trips,
           coalesce(sum(clean_total) FILTER (NOT is_new), 0)::DECIMAL(28, 2) AS old_revenue,
           count(*) FILTER (is_new) AS new_rows,
           count(clean_total) FILTER (is_new) AS new_trips,
           coalesce(sum(clean_total) FILTER (is_new), 0)::DECIMAL(28, 2) AS new_revenue
    FROM judged
    GROUP BY source_month
    HAVING new_rows > 0
), explained AS (
    SELECT *, CASE WHEN new_trips = 0 THEN 'no clean trips' WHEN old_rows > 0 THEN nullif(concat_ws(', ',
        CASE WHEN 10 * new_rows > 11 * old_rows THEN 'rows up'
             WHEN 10 * new_rows < 9 * old_rows THEN 'rows down' END,
        CASE WHEN 10 * new_trips > 11 * old_trips THEN 'trips up'
             WHEN 10 * new_trips < 9 * old_trips THEN 'trips down' END,
        CASE WHEN 10 * new_revenue > 11 * old_revenue THEN 'revenue up'
             WHEN 10 * new_revenue < 9 * old_revenue THEN 'revenue down' END
    ), '') END AS reason
    FROM months
)
SELECT * EXCLUDE (reason),
       CASE WHEN reason IS NOT NULL THEN 'hold' WHEN old_rows = 0 THEN 'new' ELSE 'accept' END
           AS verdict,
       reason
FROM explained
