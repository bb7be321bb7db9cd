WITH filled AS (
    SELECT source_month, is_new, count(COLUMNS(* EXCLUDE (source_month, is_new)))
    FROM (
        SELECT *, false AS is_new FROM raw_trips
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM reissued_trips
    )
    WHERE source_month IN (SELECT source_month FROM reissued_trips)
    GROUP BY source_month, is_new
)
SELECT source_month, column_name,
       coalesce(max(size) FILTER (NOT is_new), 0) AS old_values,
       max(size) FILTER (is_new) AS new_values,
       CASE WHEN old_values > 0 AND new_values = 0 THEN 'lost'
            WHEN old_values = 0 AND new_values > 0 THEN 'gained' ELSE 'none' END AS change
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (source_month, is_new)) INTO NAME column_name VALUE size)
GROUP BY source_month, column_name
