WITH commonest AS (
    SELECT pulocationid, failed_rules[1] AS main_rule
    FROM rule_results
    WHERE len(failed_rules) > 0
    GROUP BY pulocationid, main_rule
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, main_rule) = 1
), losses AS (
    SELECT pulocationid, count(*) AS raw_rows, count(failed_rules[1]) AS rejected_rows
    FROM rule_results
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT pulocationid AS zone_id, raw_rows, rejected_rows, main_rule,
       rejected_rows / raw_rows AS rejected_share,
       rejected_share / nullif(sum(rejected_rows) OVER () / sum(raw_rows) OVER (), 0)
           AS relative_loss
FROM losses LEFT JOIN commonest USING (pulocationid)
