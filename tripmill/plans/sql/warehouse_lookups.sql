SELECT 'week' AS lookup, *
FROM warehouse_hours
WHERE pickup_datetime >= TIMESTAMP '2016-03-10' AND pickup_datetime < TIMESTAMP '2016-03-17'
UNION ALL
SELECT 'airports', *
FROM warehouse_hours
WHERE zone_id IN (SELECT zone_id FROM zones WHERE service_zone = 'Airports')
