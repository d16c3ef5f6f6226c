WITH dated AS (
    SELECT *, (SELECT max(m.dt) FROM bus_stop m WHERE m.dt <= p.dt) AS snapshot FROM typed_passengers p
)
SELECT p.dt, if(s.stop_id ISNULL, '(unlisted)', coalesce(s.stop_type, '(unknown)')) AS stop_type,
       count(*) AS row_count, sum(gton_tnope::DOUBLE) AS boardings, sum(gtoff_tnope::DOUBLE) AS alightings
FROM dated p LEFT JOIN settled_stops s ON s.stop_id = p.stop_id AND s.dt = snapshot GROUP BY ALL
