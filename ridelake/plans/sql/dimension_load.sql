WITH loaded AS (
    SELECT dt FROM bus_route INTERSECT SELECT dt FROM bus_stop
    INTERSECT SELECT dt FROM bus_route_stop INTERSECT SELECT dt FROM bus_stop_passenger
), stored AS (
    SELECT 'dim_bus_route' AS table_name, dt, passenger_rte_id AS id FROM matched_routes
    UNION ALL SELECT 'dim_bus_stop', dt, stop_id FROM typed_stops
    UNION ALL SELECT 'bridge_bus_route_seq', dt, stop_id FROM typed_route_stops
)
SELECT table_name, dt, count(*) AS row_count, count(DISTINCT id) AS id_count, DATE '2026-06-05' AS updated_at
FROM stored JOIN loaded USING (dt) GROUP BY ALL
