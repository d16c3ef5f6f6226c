WITH fetched AS (
    SELECT portal_id, dt, count(*) FILTER (complete) = 4 AS fetched
    FROM extract_states WHERE NOT is_daily OR feed = 'bus_stop_passenger'
    GROUP BY ALL HAVING bool_or(NOT is_daily)
), variants AS (
    SELECT portal_id, dt, record ->> 'RTE_NO' AS name, count(DISTINCT (rte_id, record ->> 'RTE_NM')) AS variants
    FROM extract_records WHERE feed = 'bus_stop_passenger' GROUP BY ALL
), masters AS (
    SELECT r.portal_id, r.dt, feed, count(*) AS n, sum(coalesce(variants, 1)) AS matched,
           list_sort(list_distinct(flatten(list(json_keys(record))))) = list_sort(any_value(fields))
           AND bool_and((feed = 'bus_stop' OR rte_id NOTNULL) AND (feed = 'bus_route' OR stop_id NOTNULL)) AS passed
    FROM extract_records r JOIN declared_fields USING (feed)
    LEFT JOIN variants v ON (v.portal_id, v.dt) = (r.portal_id, r.dt) AND v.name = (record ->> 'RTE_NM')
    WHERE NOT is_daily GROUP BY ALL
), checked AS (
    SELECT portal_id, dt, bool_and(passed) AS passed, max(matched) FILTER (feed = 'bus_route')::BIGINT AS routes,
           max(n) FILTER (feed = 'bus_stop') AS stops, max(n) FILTER (feed = 'bus_route_stop') AS bridges
    FROM masters GROUP BY ALL
)
SELECT portal_id, dt,
       CASE WHEN NOT fetched THEN 'fetch_failed' WHEN passed THEN 'published' ELSE 'gate_failed' END AS status,
       if(status = 'published', routes, 0) AS route_rows, if(status = 'published', stops, 0) AS stop_rows,
       if(status = 'published', bridges, 0) AS bridge_rows
FROM fetched LEFT JOIN checked USING (portal_id, dt)
