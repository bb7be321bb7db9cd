-- Every raw row with the outcome of the fifteen cleaning rules, in order.
SELECT *, [
    tpep_pickup_datetime IS NOT NULL, tpep_dropoff_datetime IS NOT NULL,
    pulocationid IS NOT NULL, dolocationid IS NOT NULL,
    passenger_count > 0, passenger_count <= 6,
    trip_distance > 0, trip_distance < 100,
    fare_amount > 0, fare_amount < 500,
    total_amount > 0, total_amount < 500,
    tpep_dropoff_datetime > tpep_pickup_datetime,
    seconds >= 60, seconds <= 10800
] AS passed,
[n FOR n IN range(1, 16) IF passed[n] IS NOT TRUE]::INTEGER[] AS failed_rules
FROM (
    SELECT *, epoch_us(tpep_dropoff_datetime) // 1000000
              - epoch_us(tpep_pickup_datetime) // 1000000 AS seconds
    FROM raw_trips
)
