SELECT source_month, count(*) AS raw_rows,
       count(*) FILTER (coalesce(failed_rules[1], 14) >= 14) AS valid_rows,
       count(*) FILTER (len(failed_rules) = 0) AS clean_rows,
       count(DISTINCT (pulocationid, date_trunc('hour', tpep_pickup_datetime)))
           FILTER (len(failed_rules) = 0) AS aggregate_rows,
       clean_rows / nullif(aggregate_rows, 0) AS reduction_ratio
FROM rule_results
GROUP BY source_month
