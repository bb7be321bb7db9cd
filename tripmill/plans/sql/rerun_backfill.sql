WITH loaded AS (SELECT source_month FROM admissions WHERE outcome <> 'failed')
SELECT * FROM typed_hour_figures WHERE source_month IN (FROM loaded)
UNION ALL
SELECT NULL, * FROM warehouse_hours
WHERE coalesce(strftime(pickup_datetime, '%Y-%m'), '') NOT IN (FROM loaded)
