WITH routes AS (
    SELECT service_day, rte_id, count(*) AS stop_count, sum(gton_tnope::DOUBLE) AS boardings,
           sum(gtoff_tnope::DOUBLE) AS alightings,
           first(stop_id ORDER BY gton_tnope DESC, stop_id) FILTER (gton_tnope NOTNULL) AS busiest_stop_id
    FROM settled_passengers GROUP BY ALL
)
SELECT *, boardings / nullif(sum(boardings) OVER (PARTITION BY service_day), 0) AS network_share FROM routes
