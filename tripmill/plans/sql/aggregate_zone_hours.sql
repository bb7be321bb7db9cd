SELECT * FROM hour_figures WHERE source_month IS NOT NULL
