WITH stops AS (
    SELECT service_day, stop_id, count(*) AS route_count,
           sum(coalesce(gton_tnope::DOUBLE, 0) + coalesce(gtoff_tnope::DOUBLE, 0)) AS riders
    FROM settled_passengers GROUP BY ALL
)
SELECT service_day, row_number() OVER (PARTITION BY service_day ORDER BY riders DESC, stop_id)::INT AS stop_rank,
       stop_id, stop_nm, riders, route_count
FROM stops LEFT JOIN current_stops USING (stop_id) QUALIFY stop_rank <= 20
