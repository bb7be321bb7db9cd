SELECT source_month, rule_no::INTEGER AS rule_no,
       count(*) FILTER (list_contains(failed_rules, rule_no)) AS failed_rows,
       count(*) FILTER (failed_rules[1] = rule_no) AS first_failed_rows
FROM (SELECT source_month, failed_rules, unnest(range(1, 16)) AS rule_no FROM rule_results)
GROUP BY ALL
