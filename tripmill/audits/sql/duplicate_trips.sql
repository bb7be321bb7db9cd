SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       count(*) AS copies, count(DISTINCT source_month) AS files,
       min(source_month) AS first_source_month, count(DISTINCT total_amount) AS versions
FROM clean_trips
GROUP BY ALL
HAVING count(*) > 1
