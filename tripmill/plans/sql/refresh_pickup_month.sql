SELECT * FROM warehouse_hours WHERE strftime(pickup_datetime, '%Y-%m') IS DISTINCT FROM '2016-03'
UNION ALL
SELECT * EXCLUDE (source_month)
FROM typed_hour_figures
WHERE source_month IS NULL AND strftime(pickup_datetime, '%Y-%m') = '2016-03'
