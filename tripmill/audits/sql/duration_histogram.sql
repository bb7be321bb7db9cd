SELECT *, sum(row_count) OVER (PARTITION BY source_month ORDER BY bucket)
          / sum(row_count) OVER (PARTITION BY source_month) AS cumulative_share
FROM (
    SELECT source_month,
           (CASE WHEN seconds < 0 THEN -1 WHEN seconds > 10800 THEN 181
                 ELSE seconds // 60 END)::INTEGER AS bucket,
           count(*) AS row_count
    FROM rule_results
    WHERE seconds IS NOT NULL
    GROUP BY ALL
)
