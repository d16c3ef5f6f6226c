WITH kinds AS (
    SELECT rte_id, stop_id, coalesce(rte_type, '(unknown)') AS rte_type, coalesce(stop_type, '(unknown)') AS stop_type,
           dayofweek(service_day)::INT + 1 AS day_of_week, gton_tnope, gtoff_tnope
    FROM settled_passengers LEFT JOIN current_routes USING (rte_id) LEFT JOIN current_stops USING (stop_id)
)
SELECT grouping(rte_type, stop_type, day_of_week)::INT AS rolled_up, rte_type, stop_type, day_of_week,
       count(DISTINCT rte_id) AS route_count, count(DISTINCT stop_id) AS stop_count,
       sum(gton_tnope::DOUBLE) AS boardings, sum(gtoff_tnope::DOUBLE) AS alightings
FROM kinds GROUP BY CUBE (rte_type, stop_type, day_of_week) HAVING count(*) > 0
