-- The warehouse rows that have a zone, a time and trips.
SELECT *, date_trunc('hour', pickup_datetime) AS pickup_hour,
       strftime(pickup_datetime, '%Y-%m') AS pickup_month
FROM warehouse_hours
WHERE zone_id IS NOT NULL AND pickup_datetime IS NOT NULL AND trip_count > 0
