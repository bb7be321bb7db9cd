SELECT * EXCLUDE (source_month) FROM typed_hour_figures WHERE source_month IS NULL
