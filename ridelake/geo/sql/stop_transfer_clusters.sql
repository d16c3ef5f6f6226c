WITH RECURSIVE neighbours AS MATERIALIZED (
    FROM stop_distances WHERE distance_m <= 100
), reached(stop_id, origin) AS (
    SELECT stop_id, stop_id FROM current_stops
    UNION
    SELECT stop_id_b, origin FROM reached JOIN neighbours ON stop_id_a = stop_id WHERE origin < stop_id_b
), members AS (
    SELECT stop_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT cluster_id, count(DISTINCT stop_id) AS stop_count, count(DISTINCT rte_id) AS route_count
    FROM members LEFT JOIN current_route_stops USING (stop_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (cluster_id)
