WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, pulocationid, dolocationid, passenger_count,
           epoch_us(tpep_pickup_datetime) AS micros
    FROM clean_trips
), matched AS (
    SELECT one.id, one.pulocationid, one.dolocationid, count(other.id) AS partners
    FROM numbered one
    LEFT JOIN numbered other
      ON other.pulocationid = one.pulocationid AND other.dolocationid = one.dolocationid
     AND other.micros BETWEEN one.micros - 300000000 AND one.micros + 300000000
     AND other.id <> one.id AND one.passenger_count + other.passenger_count <= 6
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, count(*) AS trips, (sum(partners) // 2)::BIGINT AS pairs,
       count(*) FILTER (partners > 0) AS poolable_trips
FROM matched
GROUP BY ALL
HAVING sum(partners) > 0
