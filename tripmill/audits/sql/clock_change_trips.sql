WITH readings AS (
    SELECT timezone('America/New_York', timezone('UTC', instant)) + INTERVAL 1 HOUR AS changed_at,
           timezone('America/New_York', timezone('UTC', instant + INTERVAL 1 HOUR)) AS changed_to
    FROM (
        SELECT unnest(range(new_year, new_year + INTERVAL 1 YEAR, INTERVAL 1 HOUR)) AS instant
        FROM (
            SELECT DISTINCT date_trunc('year', unnest([tpep_pickup_datetime, tpep_dropoff_datetime]))
            FROM raw_trips
        ) years(new_year)
    )
), changes AS (
    SELECT changed_at, least(changed_at, changed_to) AS low, greatest(changed_at, changed_to) AS high,
           date_diff('second', changed_at, changed_to) AS shift
    FROM readings WHERE changed_at <> changed_to
), judged AS (
    SELECT *,
           tpep_pickup_datetime >= low AND tpep_pickup_datetime < high AS starts_inside,
           tpep_dropoff_datetime >= low AND tpep_dropoff_datetime < high AS ends_inside,
           tpep_pickup_datetime < low AND tpep_dropoff_datetime >= high
               OR shift < 0 AND starts_inside AND ends_inside
                  AND tpep_dropoff_datetime < tpep_pickup_datetime AS crosses,
           epoch_us(tpep_dropoff_datetime) // 1000000
               - epoch_us(tpep_pickup_datetime) // 1000000 AS wall_seconds,
           coalesce(pulocationid IS NOT NULL AND dolocationid IS NOT NULL
               AND passenger_count > 0 AND passenger_count <= 6
               AND trip_distance > 0 AND trip_distance < 100
               AND fare_amount > 0 AND fare_amount < 500
               AND total_amount > 0 AND total_amount < 500, false) AS otherwise_valid
    FROM raw_trips JOIN changes
        ON year(changed_at) IN (year(tpep_pickup_datetime), year(tpep_dropoff_datetime))
        AND least(tpep_pickup_datetime, tpep_dropoff_datetime) < high
        AND greatest(tpep_pickup_datetime, tpep_dropoff_datetime) >= low
)
SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       changed_at,
       CASE WHEN crosses THEN if(shift > 0, 'overstated', 'understated')
            ELSE if(shift > 0, 'impossible', 'ambiguous') END AS finding,
       wall_seconds,
       CASE WHEN crosses THEN wall_seconds - shift END AS true_seconds,
       otherwise_valid AND wall_seconds BETWEEN 60 AND 10800 AS is_clean,
       CASE WHEN crosses THEN otherwise_valid AND true_seconds BETWEEN 60 AND 10800 END AS clean_if_corrected
FROM judged
WHERE wall_seconds IS NOT NULL AND (crosses OR starts_inside OR ends_inside)
