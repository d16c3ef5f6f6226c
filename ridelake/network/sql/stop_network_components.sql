WITH RECURSIVE ties AS MATERIALIZED (
    SELECT DISTINCT a.rte_id, b.rte_id AS other FROM current_route_stops a JOIN current_route_stops b USING (stop_id)
), reached(rte_id, origin) AS (
    SELECT rte_id, min(stop_id) FROM current_route_stops GROUP BY ALL
    UNION
    SELECT other, origin FROM reached JOIN ties USING (rte_id)
), members AS (
    FROM current_route_stops JOIN (SELECT rte_id, min(origin) AS component_id FROM reached GROUP BY ALL) USING (rte_id)
), sizes AS (
    SELECT component_id, count(DISTINCT stop_id) AS stop_count, count(DISTINCT rte_id) AS route_count
    FROM members GROUP BY ALL
)
SELECT DISTINCT stop_id, sizes.* FROM members JOIN sizes USING (component_id)
