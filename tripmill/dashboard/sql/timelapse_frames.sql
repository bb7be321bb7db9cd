SELECT dense_rank() OVER (ORDER BY pickup_hour) AS frame_no, *,
       trips / max(trips) OVER (PARTITION BY pickup_hour) AS intensity
FROM (SELECT pickup_hour, zone_id, sum(trip_count)::BIGINT AS trips FROM usable_hours GROUP BY ALL)
