WITH ring_areas AS (
    SELECT zone_id, is_outer, 3958.8 ** 2 * abs(list_sum([
        radians(edge.b[1] - edge.a[1]) * (sin(radians(edge.a[2])) + sin(radians(edge.b[2]))) / 2
        FOR edge IN [struct_pack(a := ring[n], b := ring[n % len(ring) + 1])
                     FOR n IN range(1, len(ring) + 1)]
    ])) AS area
    FROM (
        SELECT zone_id, unnest(rings) AS ring, generate_subscripts(rings, 1) = 1 AS is_outer
        FROM zone_polygons
    )
), totals AS (
    SELECT zone_id, sum(trip_count)::BIGINT AS total FROM usable_hours GROUP BY ALL
)
SELECT zone_id, sum(if(is_outer, area, -area)) AS square_miles, coalesce(total, 0) AS trips,
       if(square_miles > 0, trips / square_miles, NULL) AS trips_per_square_mile
FROM ring_areas LEFT JOIN totals USING (zone_id)
GROUP BY zone_id, total
