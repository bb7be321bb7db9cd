SELECT GROUPING(borough, pickup_month, payment_type)::INTEGER AS totalled,
       borough, pickup_month, payment_type, count(*) AS trips,
       count(DISTINCT pulocationid) AS active_zones, sum(total_to_cents)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, strftime(pickup_hour, '%Y-%m') AS pickup_month FROM clean_trips)
LEFT JOIN zones ON zone_id = pulocationid
GROUP BY CUBE (borough, pickup_month, payment_type)
HAVING count(*) > 0
