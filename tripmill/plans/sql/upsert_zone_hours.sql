WITH fresh AS (SELECT * EXCLUDE (source_month) FROM typed_hour_figures WHERE source_month IS NULL)
SELECT * FROM warehouse_hours ANTI JOIN fresh USING (zone_id, pickup_datetime)
UNION ALL
SELECT * FROM fresh
