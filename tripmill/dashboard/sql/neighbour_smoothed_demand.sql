WITH corners AS (
    SELECT DISTINCT zone_id, point[1] AS east, point[2] AS north
    FROM (SELECT zone_id, unnest(flatten(rings)) AS point FROM zone_polygons)
), members AS (
    SELECT DISTINCT centre.zone_id, other.zone_id AS member
    FROM corners centre JOIN corners other USING (east, north)
), totals AS (
    SELECT zone_id AS member, sum(trip_count)::BIGINT AS total FROM usable_hours GROUP BY ALL
)
SELECT zone_id, max(coalesce(total, 0)) FILTER (member = zone_id) AS trips,
       count(*) - 1 AS neighbours, avg(coalesce(total, 0)) AS smoothed_trips
FROM members LEFT JOIN totals USING (member)
GROUP BY zone_id
