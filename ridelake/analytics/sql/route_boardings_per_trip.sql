WITH owners AS (
    SELECT p.rte_id, coalesce(min(by_id.rte_id), min(by_name.rte_id)) AS owner
    FROM (SELECT DISTINCT rte_id, rte_nm FROM typed_passengers) p
    LEFT JOIN current_routes by_id ON by_id.rte_id = p.rte_id
    LEFT JOIN current_routes by_name ON by_name.rte_nm = p.rte_nm
    GROUP BY ALL
), boarded AS (
    SELECT owner AS rte_id, service_day, sum(gton_tnope::DOUBLE) AS riders
    FROM settled_passengers JOIN owners USING (rte_id) GROUP BY owner, service_day
), days AS (
    FROM boarded
    JOIN (SELECT rte_id, service_day, max(bus_opr)::DOUBLE AS buses FROM settled_trips GROUP BY ALL)
    USING (rte_id, service_day)
    WHERE riders NOTNULL AND buses > 0
)
SELECT rte_id, count(service_day) AS day_count, sum(riders) AS boardings, sum(buses) AS trips,
       boardings / trips AS boardings_per_trip,
       if(dist > 0, boardings_per_trip / dist::DOUBLE, NULL) AS boardings_per_bus_km
FROM current_routes LEFT JOIN days USING (rte_id) GROUP BY rte_id, dist
