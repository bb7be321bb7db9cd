-- The valid trips, with their amounts as written: in cents, and in whole units of 1e-20.
SELECT *,
       date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
       (seconds * 100 + 30) // 60 AS hundredths,
       fare_amount::VARCHAR::DECIMAL(38, 20) AS exact_fare,
       trip_distance::VARCHAR::DECIMAL(38, 20) AS exact_distance,
       replace(exact_fare::VARCHAR, '.', '')::HUGEINT AS fare_units,
       replace(exact_distance::VARCHAR, '.', '')::HUGEINT AS distance_units,
       round(exact_fare, 2)::DECIMAL(10, 2) AS fare_to_cents,
       round(total_amount::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(10, 2) AS total_to_cents
FROM (
    SELECT *, epoch_us(tpep_dropoff_datetime) // 1000000
              - epoch_us(tpep_pickup_datetime) // 1000000 AS seconds
    FROM raw_trips
)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND passenger_count > 0 AND passenger_count <= 6
  AND trip_distance > 0 AND trip_distance < 100
  AND fare_amount > 0 AND fare_amount < 500
  AND total_amount > 0 AND total_amount < 500
  AND NOT isnan(passenger_count + trip_distance + fare_amount + total_amount)
  AND seconds BETWEEN 60 AND 10800
