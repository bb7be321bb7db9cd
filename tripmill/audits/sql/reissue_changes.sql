SELECT *, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
               ELSE 'recounted' END AS change
FROM (
    SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
           dolocationid, passenger_count, trip_distance, fare_amount, total_amount,
           count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM (
        SELECT *, false AS is_new FROM raw_trips
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM reissued_trips
    )
    WHERE source_month IN (SELECT source_month FROM reissued_trips)
    GROUP BY ALL
)
WHERE old_rows <> new_rows
