WITH delivered AS (
    SELECT *, false AS is_new FROM raw_trips
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM reissued_trips
), hours AS (
    SELECT source_month, is_new, pulocationid, date_trunc('hour', tpep_pickup_datetime),
           count(*) AS trips,
           (floor(200 * sum(fare_amount::VARCHAR::DECIMAL(38, 20)))::BIGINT + count(*))
               // (2 * count(*)) AS mean_cents
    FROM delivered
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND passenger_count > 0 AND passenger_count <= 6
      AND trip_distance > 0 AND trip_distance < 100
      AND fare_amount > 0 AND fare_amount < 500
      AND total_amount > 0 AND total_amount < 500
      AND NOT isnan(passenger_count + trip_distance + fare_amount + total_amount)
      AND epoch_us(tpep_dropoff_datetime) // 1000000
          - epoch_us(tpep_pickup_datetime) // 1000000 BETWEEN 60 AND 10800
    GROUP BY ALL
), totals AS (
    SELECT source_month AS month, is_new, count(*) AS hour_rows, sum(trips)::BIGINT AS trips,
           sum(trips * mean_cents * 0.01) AS fares
    FROM hours GROUP BY ALL
), states AS (
    SELECT phase::INTEGER AS phase, source_month, reissued
    FROM (
        SELECT source_month, bool_or(is_new) AS reissued, bool_and(is_new) AS added
        FROM delivered GROUP BY ALL
    ), range(1, 5) phases(phase)
    WHERE phase > 1 OR NOT added
)
SELECT phase, source_month, coalesce(cleaned.trips, 0) AS clean_rows,
       coalesce(loaded.hour_rows, 0) AS warehouse_rows, coalesce(loaded.trips, 0) AS warehouse_trips,
       coalesce(loaded.fares, 0)::DECIMAL(28, 2) AS warehouse_fares,
       reissued AND phase = 2 AS load_due
FROM states
LEFT JOIN totals cleaned ON cleaned.month = source_month AND cleaned.is_new = (reissued AND phase > 1)
LEFT JOIN totals loaded ON loaded.month = source_month AND loaded.is_new = (reissued AND phase > 2)
