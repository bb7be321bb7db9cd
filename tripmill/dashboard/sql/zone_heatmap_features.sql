SELECT feature_id, zone_id, zone_name, coalesce(total, 0) AS trips,
       coalesce(total / max(total) OVER (), 0) AS intensity,
       coalesce(TRY_CAST(geojson AS JSON) ->> '$.type' IN ('Polygon', 'MultiPolygon'), false)
           AS drawable,
       geojson
FROM zone_shapes
LEFT JOIN zones USING (zone_id)
LEFT JOIN (SELECT zone_id, sum(trip_count)::BIGINT AS total FROM usable_hours GROUP BY ALL)
    USING (zone_id)
