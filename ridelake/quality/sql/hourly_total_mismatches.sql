WITH delivered AS (
    SELECT 'bus_stop_trip_count' AS table_name, dt, base_ymd, rte_id, stop_id AS place_id,
           bus_opr::DOUBLE AS reported_total, list_value(*COLUMNS('^bus_opr_'))::DOUBLE[] AS hours
    FROM typed_trips
    UNION ALL
    SELECT 'bus_dong_passenger', dt, base_ymd, NULL, dong_id, bus_psng, list_value(*COLUMNS('^bus_psng_'))
    FROM typed_area_boardings
)
SELECT * EXCLUDE hours, coalesce(list_sum(hours), 0) AS hourly_sum, (24 - list_count(hours))::INT AS null_hours,
       CASE WHEN reported_total ISNULL THEN 'no_total' WHEN null_hours > 0 THEN 'null_hours'
            WHEN abs(reported_total - hourly_sum) > 0.001 THEN 'mismatch' END AS problem
FROM delivered WHERE problem NOTNULL
