WITH loaded AS (
    SELECT source_month AS month FROM admissions WHERE outcome <> 'failed'
), inserted AS (
    SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS dated
    FROM hour_figures
    WHERE source_month IN (SELECT month FROM loaded)
), counts AS (
    SELECT month,
           (SELECT count(*) FROM raw_trips WHERE source_month = month) AS raw_rows,
           (SELECT count(*) FROM clean_trips WHERE source_month = month) AS clean_rows,
           (SELECT count(*) FROM inserted WHERE source_month = month) AS aggregate_rows,
           (SELECT count(*) FROM warehouse_hours WHERE strftime(pickup_datetime, '%Y-%m') = month)
               + (SELECT count(*) FROM inserted WHERE dated = month AND source_month < month)
               AS deleted_rows,
           (SELECT count(*) FROM inserted WHERE dated = month AND source_month = month)
               AS verified_rows
    FROM loaded
)
SELECT source_month, CASE WHEN month IS NULL THEN 'failed' ELSE 'loaded' END AS status,
       counts.* EXCLUDE (month)
FROM admissions LEFT JOIN counts ON month = source_month
