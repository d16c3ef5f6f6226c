WITH checks AS (
    SELECT table_name, unnest(['schema', 'non_empty'] || ['not_null:' || name FOR name IN required]) AS check_name
    FROM (VALUES ('bus_stop_passenger', ['base_ymd', 'rte_id', 'stop_id']),
                 ('bus_stop_trip_count', ['base_ymd', 'rte_id', 'stop_id']),
                 ('bus_dong_passenger', ['base_ymd', 'dong_id'])) declared(table_name, required)
)
SELECT table_name, dt, check_name,
       CASE check_name
           WHEN 'schema' THEN 0
           WHEN 'non_empty' THEN (count(r.dt) = 0)::BIGINT
           WHEN 'not_null:base_ymd' THEN count(r.dt) - count(base_ymd)
           WHEN 'not_null:rte_id' THEN count(r.dt) - count(rte_id)
           ELSE count(r.dt) - count(id)
       END AS violations,
       violations = 0 AS passed
FROM checks CROSS JOIN (SELECT DISTINCT dt FROM daily_rows) LEFT JOIN daily_rows r USING (table_name, dt)
GROUP BY table_name, dt, check_name
