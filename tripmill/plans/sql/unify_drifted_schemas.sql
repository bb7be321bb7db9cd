SELECT 'first' AS delivery,
       source_month IN (SELECT source_month FROM reissued_trips) AS superseded, *
FROM raw_trips
UNION ALL BY NAME
SELECT 'reissue' AS delivery, false AS superseded, * FROM reissued_trips
