SELECT pulocationid, dolocationid, count(*) AS est_trips,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM clean_trips
GROUP BY pulocationid, dolocationid
QUALIFY 200 * est_trips >= total_trips
