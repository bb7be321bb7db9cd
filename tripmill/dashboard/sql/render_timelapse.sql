WITH edges AS (
    SELECT zone_id, place, number, ring[n][1] AS x1, ring[n][2] AS y1,
           ring[n + 1][1] AS x2, ring[n + 1][2] AS y2
    FROM (
        SELECT *, unnest(range(1, len(ring))) AS n
        FROM (
            SELECT zone_id, place, unnest(rings) AS ring, generate_subscripts(rings, 1) AS number
            FROM zone_polygons
        )
    )
), box AS (
    SELECT min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north FROM edges
), sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM edges
    JOIN (SELECT y::INTEGER AS y, north - (y + 0.5) * (north - south) / 128 AS lat
          FROM box, range(128) lines(y)) ON lat BETWEEN least(y1, y2) AND greatest(y1, y2),
         (SELECT x::INTEGER AS x, west + (x + 0.5) * (east - west) / 128 AS lon
          FROM box, range(128) lines(x))
), by_ring AS (
    SELECT zone_id, place, number, x, y,
           bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border,
           count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside
    FROM sides GROUP BY ALL
), pixels AS (
    SELECT x, y, min(zone_id) AS zone_id
    FROM (
        SELECT zone_id, place, x, y FROM by_ring GROUP BY ALL
        HAVING bool_or(number = 1 AND (inside OR on_border))
           AND NOT bool_or(number > 1 AND inside AND NOT on_border)
    )
    GROUP BY ALL
)
SELECT pickup_month, x, y, zone_id, coalesce(total, 0) AS trips,
       coalesce(total / max(total) OVER (), 0) AS intensity
FROM (FROM pixels, (SELECT DISTINCT pickup_month FROM usable_hours))
LEFT JOIN (SELECT pickup_month, zone_id, sum(trip_count)::BIGINT AS total FROM usable_hours GROUP BY ALL)
    USING (pickup_month, zone_id)
