SELECT * FROM typed_hour_figures WHERE source_month IS NOT NULL
