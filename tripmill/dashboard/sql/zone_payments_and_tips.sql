SELECT pulocationid AS zone_id,
       count(*) FILTER (payment_type = 1) AS card_trips,
       count(*) FILTER (payment_type = 2) AS cash_trips,
       count(*) FILTER (coalesce(payment_type, 0) NOT IN (1, 2)) AS other_trips,
       avg((tip_amount > 0)::INTEGER) FILTER (judged) AS tipped_share,
       sum(tip_amount) FILTER (judged) / sum(fare_amount) FILTER (judged) AS tip_rate
FROM (
    SELECT *, payment_type = 1 AND tip_amount >= 0 AND tip_amount < 500 AS judged FROM clean_trips
)
GROUP BY ALL
