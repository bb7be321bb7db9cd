WITH expected AS (
    SELECT pulocationid AS zone_id, pickup_hour, count(*) AS due FROM clean_trips GROUP BY ALL
), kept AS (
    SELECT zone_id, date_trunc('hour', pickup_datetime) AS pickup_hour,
           sum(coalesce(trip_count, 0)) AS held, count(*) AS copies
    FROM warehouse_hours WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT strftime(pickup_hour, '%Y-%m') AS pickup_month,
       coalesce(sum(copies), 0)::BIGINT AS stored_rows,
       count(*) FILTER (due = held) AS matching,
       count(*) FILTER (due <> held) AS differing,
       count(*) FILTER (held IS NULL) AS missing,
       count(zone_id) FILTER (due IS NULL) AS surplus,
       count(zone_id) FILTER (copies > 1) AS repeated
FROM expected FULL JOIN kept USING (zone_id, pickup_hour)
GROUP BY ALL
