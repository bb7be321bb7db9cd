-- The distinct polygons of each zone's well-formed features, with the place where each first stands.
SELECT zone_id, rings, min([feature_id, number]) AS place
FROM (
    SELECT zone_id, feature_id, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS number
    FROM (
        SELECT *, CASE shape ->> '$.type'
                      WHEN 'Polygon' THEN [TRY_CAST(shape -> '$.coordinates' AS DOUBLE[][][])]
                      WHEN 'MultiPolygon' THEN TRY_CAST(shape -> '$.coordinates' AS DOUBLE[][][][])
                  END AS polygons
        FROM (SELECT zone_id, feature_id, TRY_CAST(geojson AS JSON) AS shape FROM zone_shapes)
    )
    WHERE zone_id IS NOT NULL
      AND regexp_full_match(shape ->> '$.coordinates', '[-+0-9.eE,\[\]]+')
      AND list_bool_and([coalesce(len(part) > 0, false) FOR part IN polygons])
      AND list_bool_and([coalesce(len(ring) >= 4 AND ring[1] = ring[-1], false)
                         FOR ring IN flatten(polygons)])
      AND list_bool_and([point[2] IS NOT NULL FOR point IN flatten(flatten(polygons))])
)
GROUP BY zone_id, rings
