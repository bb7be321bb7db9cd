WITH current_rows AS (
    SELECT * FROM raw_trips WHERE source_month NOT IN (SELECT source_month FROM reissued_trips)
    UNION ALL BY NAME
    SELECT * FROM reissued_trips
), timed AS (
    SELECT *, epoch_us(tpep_dropoff_datetime) // 1000000
              - epoch_us(tpep_pickup_datetime) // 1000000 AS seconds
    FROM current_rows
), totals AS (
    SELECT source_month, pulocationid AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS pickup_datetime, count(*) AS trip_count,
           floor(200 * sum(fare_amount::VARCHAR::DECIMAL(38, 20)))::BIGINT AS fare,
           floor(200 * sum(trip_distance::VARCHAR::DECIMAL(38, 20)))::BIGINT AS distance,
           2 * sum((seconds * 100 + 30) // 60) AS duration
    FROM timed
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND passenger_count > 0 AND passenger_count <= 6
      AND trip_distance > 0 AND trip_distance < 100
      AND fare_amount > 0 AND fare_amount < 500
      AND total_amount > 0 AND total_amount < 500
      AND NOT isnan(passenger_count + trip_distance + fare_amount + total_amount)
      AND seconds BETWEEN 60 AND 10800
    GROUP BY ALL
)
SELECT source_month, zone_id, pickup_datetime, trip_count,
       (fare + trip_count) // (2 * trip_count) / 100 AS avg_fare_amount,
       (distance + trip_count) // (2 * trip_count) / 100 AS avg_trip_distance,
       (duration + trip_count) // (2 * trip_count) / 100 AS avg_trip_duration
FROM totals
