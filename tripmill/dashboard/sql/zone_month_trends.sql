WITH months AS (
    SELECT zone_id, pickup_month, date_trunc('month', pickup_datetime) AS first_day,
           sum(trip_count)::BIGINT AS trips
    FROM usable_hours GROUP BY ALL
)
SELECT this.zone_id, this.pickup_month, this.trips,
       month_ago.trips AS prior_month_trips, year_ago.trips AS prior_year_trips,
       this.trips / month_ago.trips AS month_ratio, this.trips / year_ago.trips AS year_ratio
FROM months this
LEFT JOIN months month_ago
  ON month_ago.zone_id = this.zone_id AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months year_ago
  ON year_ago.zone_id = this.zone_id AND year_ago.first_day = this.first_day - INTERVAL 12 MONTH
