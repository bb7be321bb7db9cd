WITH listed AS (
    SELECT source_month, vendorid, total_amount,
           [coalesce(amount, 0) FOR amount IN [
               -total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
               improvement_surcharge, congestion_surcharge, airport_fee
           ]] AS amounts
    FROM raw_trips
), gaps AS (
    SELECT source_month, vendorid,
           CASE WHEN total_amount IS NOT NULL AND list_max([abs(a) FOR a IN amounts]) < 1e9
                THEN -list_sum([round(a::VARCHAR::DECIMAL(38, 20), 2) FOR a IN amounts]) END AS gap
    FROM listed
)
SELECT source_month, vendorid, count(*) AS row_count, count(*) - count(gap) AS unchecked_rows,
       count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
       coalesce(sum(gap), 0)::DECIMAL(28, 2) AS net_gap
FROM gaps
GROUP BY ALL
