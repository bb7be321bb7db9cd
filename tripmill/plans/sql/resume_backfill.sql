SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS row_count,
       coalesce(sum(trip_count), 0)::BIGINT AS trips
FROM loaded_warehouse
GROUP BY ALL
