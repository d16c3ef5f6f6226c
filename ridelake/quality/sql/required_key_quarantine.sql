WITH delivered AS (
    SELECT 'bus_stop_passenger' AS table_name, dt, use_ymd AS raw_day, rte_id AS raw_rte_id, stops_id AS raw_place_id
    FROM bus_stop_passenger
    UNION ALL SELECT 'bus_stop_trip_count', dt, crtr_dd, rte_id, stops_id FROM bus_stop_trip_count
    UNION ALL SELECT 'bus_dong_passenger', dt, crtr_dd, NULL, dong_id FROM bus_dong_passenger
), judged AS (
    SELECT *, table_name = 'bus_dong_passenger' AS by_area,
           [CASE WHEN id ISNULL THEN ':null'
                 WHEN TRY_CAST(regexp_replace(regexp_extract(id, '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1),
                     '(\d*)\.\d*', '0\1') AS INT) ISNULL THEN ':unreadable' END
            FOR id IN [raw_rte_id, raw_place_id]] AS faults
    FROM delivered LEFT JOIN valid_days ON base_ymd = raw_day
)
SELECT table_name, dt, raw_day, raw_rte_id, raw_place_id,
       concat_ws(',',
           CASE WHEN raw_day ISNULL THEN 'base_ymd:null' WHEN service_day ISNULL THEN 'base_ymd:unreadable' END,
           if(by_area, NULL, 'rte_id' || faults[1]),
           if(by_area, 'dong_id', 'stop_id') || faults[2]) AS reasons
FROM judged WHERE reasons <> ''
