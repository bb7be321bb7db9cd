SELECT *, least(charges, voids) AS cancelled, voids - least(charges, voids) AS unmatched_voids
FROM (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           abs(total_amount) AS amount,
           count(*) FILTER (total_amount > 0) AS charges,
           count(*) FILTER (total_amount < 0) AS voids
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND abs(total_amount) < 500
    GROUP BY ALL
)
WHERE voids > 0
