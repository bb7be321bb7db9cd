SELECT source_month, subject,
       count(*) FILTER (list_has_any(failed_rules, rules)) AS faulty_rows,
       count(*) FILTER (len(failed_rules) > 0 AND list_has_all(rules, failed_rules))
           AS repairable_rows,
       repairable_rows / nullif(count(*) FILTER (len(failed_rules) = 0), 0) AS gain
FROM rule_results, (
    VALUES ('times', [1, 2, 13, 14, 15]), ('zones', [3, 4]), ('passengers', [5, 6]),
           ('distance', [7, 8]), ('amounts', [9, 10, 11, 12])
) subjects (subject, rules)
GROUP BY source_month, subject
