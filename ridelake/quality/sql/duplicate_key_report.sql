WITH listed AS (
    SELECT 'bus_stop_passenger' AS table_name, dt, base_ymd || '/' || rte_id || '/' || stop_id AS key,
           to_json(t)::VARCHAR AS content
    FROM typed_passengers t
    UNION ALL SELECT 'bus_stop_trip_count', dt, base_ymd || '/' || rte_id || '/' || stop_id, to_json(t)
    FROM typed_trips t
    UNION ALL SELECT 'bus_dong_passenger', dt, base_ymd || '/' || dong_id, to_json(t) FROM typed_area_boardings t
    UNION ALL SELECT 'bus_route_stop', dt, rte_id || '/' || stop_id || '/' || stop_seq, to_json(t)
    FROM typed_route_stops t
    UNION ALL SELECT 'bus_stop', dt, stop_id::VARCHAR, to_json(t) FROM typed_stops t
    UNION ALL SELECT 'bus_route', dt, rte_id::VARCHAR, to_json(t) FROM typed_routes t
), keys AS (
    SELECT table_name, dt, key, count(*) AS n, count(DISTINCT replace(content, '":-0.0,', '":0.0,')) AS variants
    FROM listed GROUP BY ALL
)
SELECT table_name, dt, sum(if(key ISNULL, n, 0))::BIGINT AS null_key_rows, count(key) AS key_count,
       count(key) FILTER (n > 1) AS repeated_keys, count(key) FILTER (variants > 1) AS conflicting_keys,
       sum(if(key ISNULL, 0, n - 1))::BIGINT AS surplus_rows
FROM keys GROUP BY ALL
