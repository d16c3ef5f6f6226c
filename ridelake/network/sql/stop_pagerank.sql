WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT stop_id, count(DISTINCT rte_id) AS route_count, count(*) OVER () AS n
    FROM current_route_stops GROUP BY stop_id
), shares AS MATERIALIZED (
    SELECT from_stop_id, to_stop_id, weight / sum(weight) OVER (PARTITION BY from_stop_id) AS share
    FROM (SELECT from_stop_id, to_stop_id, count(DISTINCT rte_id)::DOUBLE AS weight FROM current_links GROUP BY ALL)
), scores(iteration, stop_id, score) AS (
    SELECT 0, stop_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, stop_id,
           0.15 / n + 0.85 * (coalesce(received, 0)
               + sum(if(stop_id IN (SELECT from_stop_id FROM shares), 0, score)) OVER () / n)
    FROM scores JOIN nodes USING (stop_id)
    LEFT JOIN (
        SELECT to_stop_id AS stop_id, sum(score * share) AS received
        FROM scores s JOIN shares ON from_stop_id = s.stop_id GROUP BY to_stop_id
    ) USING (stop_id)
    WHERE iteration < 20
)
SELECT stop_id, score, route_count FROM scores JOIN nodes USING (stop_id) WHERE iteration = 20
