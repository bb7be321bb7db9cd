SELECT id AS zone_id,
       EXISTS (SELECT 1 FROM zones WHERE zone_id = id) AS in_lookup,
       EXISTS (SELECT 1 FROM zone_shapes WHERE zone_id = id AND geojson IS NOT NULL) AS has_shape,
       (SELECT count(*) FROM clean_trips WHERE pulocationid = id) AS pickups,
       (SELECT count(*) FROM clean_trips WHERE dolocationid = id) AS dropoffs
FROM (SELECT pulocationid AS id FROM clean_trips UNION SELECT dolocationid FROM clean_trips)
WHERE NOT EXISTS (
    SELECT 1 FROM zones JOIN zone_shapes USING (zone_id) WHERE zone_id = id AND geojson IS NOT NULL
)
