WITH files AS (
    SELECT source_month, CAST(source_month || '-01' AS TIMESTAMP) AS start, count(*) AS row_count
    FROM raw_trips GROUP BY ALL
), pickups AS (
    SELECT source_month, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS size
    FROM raw_trips GROUP BY ALL
), hours AS (
    SELECT *, count(size) OVER (PARTITION BY source_month ORDER BY hour) AS covered_so_far
    FROM (SELECT *, unnest(range(start, start + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour FROM files)
    LEFT JOIN pickups USING (source_month, hour)
), longest AS (
    SELECT source_month, count(*) AS gap_hours, min(hour) AS gap_start
    FROM hours WHERE size IS NULL GROUP BY source_month, covered_so_far
    QUALIFY row_number() OVER (PARTITION BY source_month ORDER BY gap_hours DESC, gap_start) = 1
)
SELECT source_month, row_count, coalesce(sum(size), 0)::BIGINT AS own_rows, count(*) AS month_hours,
       count(size) AS covered_hours, coalesce(gap_hours, 0) AS longest_gap_hours, gap_start
FROM hours LEFT JOIN longest USING (source_month)
GROUP BY ALL
