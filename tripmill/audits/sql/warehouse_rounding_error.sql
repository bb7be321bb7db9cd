WITH exact AS (
    SELECT source_month, pulocationid AS zone_id, pickup_hour AS pickup_datetime,
           sum(fare_to_cents) AS fare_amount, sum(round(exact_distance, 2)) AS trip_distance,
           sum(hundredths) * 0.01 AS trip_duration_minutes
    FROM clean_trips
    GROUP BY ALL
), compared AS (
    SELECT source_month, measure, total,
           trip_count * CASE measure WHEN 'fare_amount' THEN avg_fare_amount
                                     WHEN 'trip_distance' THEN avg_trip_distance
                                     ELSE avg_trip_duration END - total AS error
    FROM exact UNPIVOT (total FOR measure IN (fare_amount, trip_distance, trip_duration_minutes))
    JOIN typed_hour_figures USING (source_month, zone_id, pickup_datetime)
)
SELECT source_month, measure, sum(total)::DECIMAL(28, 2) AS true_total,
       sum(error)::DECIMAL(28, 2) AS net_error, sum(abs(error))::DECIMAL(28, 2) AS gross_error,
       count(*) FILTER (error <> 0) AS inexact_rows
FROM compared
GROUP BY ALL
