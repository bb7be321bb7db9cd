WITH deliveries AS (
    SELECT {source_month: source_month, vendorid: vendorid,
            tpep_pickup_datetime: tpep_pickup_datetime, tpep_dropoff_datetime: tpep_dropoff_datetime,
            pulocationid: pulocationid, dolocationid: dolocationid} AS trip,
           * EXCLUDE (source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                      pulocationid, dolocationid)
    FROM (SELECT *, false AS is_new FROM raw_trips
          UNION ALL BY NAME
          SELECT *, true AS is_new FROM reissued_trips)
)
SELECT trip.*,
       CASE WHEN bool_or(is_new AND COLUMNS(* EXCLUDE (trip, is_new)) IS NOT NULL) OVER same_file
                THEN COLUMNS(* EXCLUDE (trip, is_new))
            WHEN min(COLUMNS(* EXCLUDE (trip, is_new))) OVER same_trip
                 = max(COLUMNS(* EXCLUDE (trip, is_new))) OVER same_trip
                THEN min(COLUMNS(* EXCLUDE (trip, is_new))) OVER same_trip END
FROM deliveries
WINDOW same_file AS (PARTITION BY trip.source_month), same_trip AS (PARTITION BY trip)
QUALIFY is_new
