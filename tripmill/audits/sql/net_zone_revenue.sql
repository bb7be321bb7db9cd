WITH voids AS (
    SELECT DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                     dolocationid) AS trip,
           round(-total_amount::VARCHAR::DECIMAL(38, 20), 2) AS voided
    FROM raw_trips
    WHERE total_amount < 0 AND total_amount > -500
), charges AS (
    SELECT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid) AS trip,
           strftime(pickup_hour, '%Y-%m') AS pickup_month, pulocationid AS zone_id, total_to_cents
    FROM clean_trips
), trips AS (
    SELECT pickup_month, zone_id, sum(total_to_cents) AS gross,
           coalesce(sum(DISTINCT voided), 0) AS cancelled,
           coalesce(max(total_to_cents) FILTER (voided IS NULL), 0) AS worth
    FROM charges LEFT JOIN voids ON charges.trip = voids.trip AND total_to_cents = voided
    GROUP BY pickup_month, zone_id, charges.trip
)
SELECT pickup_month, zone_id, sum(gross)::DECIMAL(28, 2) AS gross_revenue,
       sum(gross - cancelled - worth)::DECIMAL(28, 2) AS repeated_revenue,
       sum(cancelled)::DECIMAL(28, 2) AS voided_revenue, sum(worth)::DECIMAL(28, 2) AS net_revenue
FROM trips
GROUP BY ALL
