WITH hours AS (
    SELECT pulocationid AS zone_id, pickup_hour, count(*) AS trips FROM clean_trips GROUP BY ALL
)
SELECT this.*,
       (sum(this.trips) OVER (PARTITION BY this.zone_id ORDER BY this.pickup_hour
                              RANGE INTERVAL 23 HOUR PRECEDING))::BIGINT AS trips_24h,
       coalesce(past.trips, 0) AS week_ago_trips
FROM hours this
LEFT JOIN hours past
  ON past.zone_id = this.zone_id AND past.pickup_hour = this.pickup_hour - INTERVAL 168 HOUR
