WITH decoded AS (
    SELECT source_month, vendorid,
           CASE WHEN ratecodeid IS NOT NULL THEN CASE ratecodeid
               WHEN 1 THEN 'standard' WHEN 2 THEN 'airport' WHEN 3 THEN 'out of town'
               WHEN 5 THEN 'negotiated' WHEN 99 THEN 'unknown' ELSE 'undocumented'
           END ELSE 'missing' END AS ratecodeid,
           CASE WHEN payment_type IS NOT NULL THEN CASE payment_type
               WHEN 0 THEN 'not entered' WHEN 1 THEN 'card' WHEN 2 THEN 'cash'
               WHEN 3 THEN 'no charge' WHEN 4 THEN 'dispute' ELSE 'undocumented'
           END ELSE 'missing' END AS payment_type,
           CASE WHEN store_and_fwd_flag IS NOT NULL THEN CASE upper(trim(store_and_fwd_flag))
               WHEN 'N' THEN 'sent at once' WHEN 'Y' THEN 'sent later' ELSE 'undocumented'
           END ELSE 'missing' END AS store_and_fwd_flag
    FROM raw_trips
)
SELECT source_month, vendorid, column_name, meaning, count(*) AS row_count,
       row_count / sum(row_count) OVER (PARTITION BY source_month, vendorid, column_name) AS share
FROM decoded UNPIVOT (meaning FOR column_name IN (ratecodeid, payment_type, store_and_fwd_flag))
GROUP BY source_month, vendorid, column_name, meaning
