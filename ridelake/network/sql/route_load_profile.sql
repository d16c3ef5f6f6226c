WITH riders AS (
    SELECT rte_id, stop_id, sum(gton_tnope::DOUBLE) AS got_on, sum(gtoff_tnope::DOUBLE) AS got_off
    FROM settled_passengers WHERE service_day >= (SELECT max(dt) FROM bus_route_stop) GROUP BY ALL
), visits AS (
    SELECT rte_id, stop_seq, stop_id, lnkg_len,
           if(stop_seq = min(stop_seq) OVER stop, coalesce(got_on, 0), 0) AS boardings,
           if(stop_seq = max(stop_seq) OVER stop, coalesce(got_off, 0), 0) AS alightings
    FROM current_route_stops LEFT JOIN riders USING (rte_id, stop_id)
    WINDOW stop AS (PARTITION BY rte_id, stop_id)
), loads AS (
    SELECT * EXCLUDE lnkg_len, sum(boardings - alightings) OVER course AS load_after,
           load_after * lead(lnkg_len) OVER course / 1000 AS passenger_km
    FROM visits WINDOW course AS (PARTITION BY rte_id ORDER BY stop_seq)
)
SELECT *, row_number() OVER (PARTITION BY rte_id ORDER BY load_after DESC, stop_seq) = 1 AS is_fullest FROM loads
