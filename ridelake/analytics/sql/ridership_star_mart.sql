WITH dated AS (
    SELECT *, (SELECT max(m.dt) FROM bus_route m WHERE m.dt <= service_day) AS route_dt,
              (SELECT max(m.dt) FROM bus_stop m WHERE m.dt <= service_day) AS stop_dt
    FROM settled_passengers
)
SELECT p.service_day, p.rte_id, p.stop_id, dayofweek(p.service_day)::INT + 1 AS day_of_week,
       isodow(p.service_day) > 5 AS is_weekend, r.rte_nm, rte_type, stop_nm, stop_type, gton_tnope, gtoff_tnope, bus_opr
FROM dated p LEFT JOIN settled_trips USING (service_day, rte_id, stop_id)
LEFT JOIN settled_routes r ON r.rte_id = p.rte_id AND r.dt = route_dt
LEFT JOIN settled_stops s ON s.stop_id = p.stop_id AND s.dt = stop_dt
