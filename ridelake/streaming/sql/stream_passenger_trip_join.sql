SELECT DISTINCT service_day, rte_id, stop_id, p.dt AS passenger_dt, t.dt AS trip_dt, gton_tnope, bus_opr,
       if(bus_opr > 0, gton_tnope::DOUBLE / bus_opr::DOUBLE, NULL) AS boardings_per_call
FROM keyed_passengers p JOIN keyed_trips t USING (service_day, rte_id, stop_id)
WHERE abs(p.dt - t.dt) <= 7
