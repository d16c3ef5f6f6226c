SELECT service_day, rte_id, stop_id, gton_tnope, gtoff_tnope, first_dt, dt AS last_dt
FROM settled_passengers
JOIN (SELECT service_day, rte_id, stop_id, min(dt) AS first_dt FROM keyed_passengers GROUP BY ALL)
USING (service_day, rte_id, stop_id)
