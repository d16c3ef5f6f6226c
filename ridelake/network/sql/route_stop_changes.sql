WITH steps AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt
    FROM (SELECT DISTINCT dt FROM bus_route_stop) QUALIFY previous_dt NOTNULL
), courses AS (
    SELECT dt, rte_id, list(stop_id ORDER BY stop_seq) AS course FROM settled_route_stops GROUP BY ALL
), compared AS (
    FROM (SELECT steps.*, rte_id, course AS now FROM steps JOIN courses USING (dt))
    FULL JOIN (SELECT steps.*, rte_id, course AS was FROM steps JOIN courses ON courses.dt = previous_dt)
    USING (dt, previous_dt, rte_id)
)
SELECT dt, rte_id, previous_dt,
       CASE WHEN was ISNULL THEN 'opened' WHEN now ISNULL THEN 'closed' ELSE 'rerouted' END AS change_kind,
       list_sort(list_distinct([s FOR s IN coalesce(now, []) IF NOT list_contains(coalesce(was, []), s)]))
           AS stops_added,
       list_sort(list_distinct([s FOR s IN coalesce(was, []) IF NOT list_contains(coalesce(now, []), s)]))
           AS stops_removed
FROM compared WHERE was IS DISTINCT FROM now
