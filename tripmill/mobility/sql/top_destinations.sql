SELECT pulocationid,
       (row_number() OVER (PARTITION BY pulocationid ORDER BY trips DESC, dolocationid))::INTEGER
           AS place,
       dolocationid, zone_name AS destination_name, trips,
       trips / sum(trips) OVER (PARTITION BY pulocationid) AS share
FROM (SELECT pulocationid, dolocationid, count(*) AS trips FROM clean_trips GROUP BY ALL)
LEFT JOIN zones ON zone_id = dolocationid
QUALIFY place <= 5
