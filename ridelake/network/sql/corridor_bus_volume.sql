WITH buses AS (
    SELECT rte_id, stop_id AS from_stop_id, avg(bus_opr::DOUBLE) AS buses
    FROM settled_trips WHERE service_day >= (SELECT max(dt) FROM bus_route_stop) GROUP BY ALL
), sections AS (
    SELECT rte_id, from_stop_id, to_stop_id, min(lnkg_len) FILTER (lnkg_len >= 0) AS metres
    FROM current_links GROUP BY ALL
)
SELECT from_stop_id, to_stop_id, count(*) AS route_count, sum(buses) AS buses_per_day, min(metres) AS length_m,
       buses_per_day * length_m / 1000 AS bus_km_per_day
FROM sections LEFT JOIN buses USING (rte_id, from_stop_id) GROUP BY from_stop_id, to_stop_id
