-- Fits minutes on miles first, then the fare on what the miles leave unexplained of the minutes.
WITH used AS (
    SELECT source_month, fare_amount AS fare, trip_distance AS miles, seconds / 60 AS minutes
    FROM clean_trips
    WHERE ratecodeid = 1 AND 45 * exact_distance <= seconds
), delays AS (
    SELECT *, minutes - regr_slope(minutes, miles) OVER (PARTITION BY source_month) * miles AS delay
    FROM used
    QUALIFY count(DISTINCT miles) OVER (PARTITION BY source_month) > 1
), minute_rates AS (
    SELECT source_month, regr_slope(fare, delay) AS per_minute
    FROM delays GROUP BY source_month
    HAVING var_pop(delay) > 1e-12 * var_pop(minutes)
), tariffs AS (
    SELECT source_month, per_minute,
           regr_intercept(fare - per_minute * minutes, miles) AS base_fare,
           regr_slope(fare - per_minute * minutes, miles) AS per_mile
    FROM used JOIN minute_rates USING (source_month)
    GROUP BY ALL
)
SELECT source_month, count(*) AS trips, base_fare, per_mile, per_minute,
       sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM used LEFT JOIN tariffs USING (source_month)
GROUP BY ALL
