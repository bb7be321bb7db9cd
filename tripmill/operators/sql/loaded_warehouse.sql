-- The warehouse after the months of 2016 have been loaded in order.
SELECT * FROM warehouse_hours WHERE year(pickup_datetime) IS DISTINCT FROM 2016
UNION ALL
SELECT * EXCLUDE (source_month)
FROM typed_hour_figures
WHERE source_month LIKE '2016-%'
  AND NOT (year(pickup_datetime) = 2016 AND strftime(pickup_datetime, '%Y-%m') > source_month)
