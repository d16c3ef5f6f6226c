WITH RECURSIVE one_ride AS MATERIALIZED (
    SELECT DISTINCT a.stop_id, b.stop_id AS target
    FROM current_route_stops a JOIN current_route_stops b ON a.rte_id = b.rte_id AND a.stop_seq < b.stop_seq
), reached(stop_id, rides) USING KEY (stop_id) AS (
    SELECT stop_id, 0 FROM main_hub
    UNION ALL
    SELECT DISTINCT target, rides + 1 FROM reached JOIN one_ride USING (stop_id)
    WHERE target NOT IN (SELECT stop_id FROM recurring.reached)
)
SELECT DISTINCT stop_id, (FROM main_hub) AS hub_stop_id, rides
FROM current_route_stops LEFT JOIN reached USING (stop_id)
