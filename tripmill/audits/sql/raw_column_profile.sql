SELECT source_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(value) - count(finite) AS non_finite_rows,
       count(*) FILTER (finite < 0) AS negative_rows, count(DISTINCT finite) AS distinct_values,
       min(finite) AS min_value, max(finite) AS max_value,
       list(finite ORDER BY finite NULLS LAST)[(count(finite) + 1) // 2] AS median_value
FROM (
    SELECT source_month, column_name, value, CASE WHEN isfinite(value) THEN value END AS finite
    FROM raw_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    ))
)
GROUP BY source_month, column_name
