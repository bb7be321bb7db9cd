WITH by_zone AS (
    SELECT pulocationid, borough, pickup_hour, date_trunc('day', pickup_hour)::TIMESTAMP AS day,
           date_trunc('month', pickup_hour)::TIMESTAMP AS month,
           count(*) OVER (PARTITION BY pulocationid, pickup_hour) >= 5 AS fits_zone
    FROM clean_trips LEFT JOIN zones ON zone_id = pulocationid
), by_hour AS (
    SELECT *, count(*) OVER (PARTITION BY fits_zone, borough, pickup_hour) >= 5 AS fits_hour FROM by_zone
), by_day AS (
    SELECT *, count(*) OVER (PARTITION BY fits_hour, borough, day) >= 5 AS fits_day FROM by_hour
), by_month AS (
    SELECT *, count(*) OVER (PARTITION BY fits_day, month) >= 5 AS fits_month FROM by_day
)
SELECT CASE WHEN fits_zone THEN 'zone_hour' WHEN fits_hour THEN 'borough_hour'
            WHEN fits_day THEN 'borough_day' WHEN fits_month THEN 'city_month'
            ELSE 'withheld' END AS level,
       CASE WHEN fits_zone THEN pulocationid END AS zone_id,
       CASE WHEN fits_day THEN borough END AS borough,
       CASE WHEN fits_hour THEN pickup_hour WHEN fits_day THEN day WHEN fits_month THEN month
       END AS period_start,
       count(*) AS trips
FROM by_month
GROUP BY 1, 2, 3, 4
