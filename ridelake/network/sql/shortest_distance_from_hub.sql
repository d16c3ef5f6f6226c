WITH RECURSIVE reached(stop_id, cost) USING KEY (stop_id) AS (
    SELECT stop_id, [0, 0]::BIGINT[] FROM main_hub
    UNION ALL
    SELECT offers.stop_id, offers.cost
    FROM (
        SELECT to_stop_id AS stop_id, min([cost[1] + lnkg_len, cost[2] + 1]) AS cost
        FROM reached r JOIN current_links ON from_stop_id = r.stop_id AND lnkg_len >= 0 GROUP BY to_stop_id
    ) offers
    LEFT JOIN recurring.reached known USING (stop_id)
    WHERE known.cost ISNULL OR offers.cost < known.cost
)
SELECT DISTINCT stop_id, (FROM main_hub) AS hub_stop_id, cost[1] AS distance_m, cost[2]::INT AS link_count
FROM current_route_stops LEFT JOIN reached USING (stop_id)
