WITH days AS (
    SELECT rte_id, service_day, sum(gton_tnope::DOUBLE) AS boardings
    FROM settled_passengers WHERE gton_tnope NOTNULL GROUP BY ALL
)
SELECT d.rte_id, d.service_day, d.boardings,
       count(*) FILTER (d.service_day - e.service_day < 7)::INT AS days_in_week,
       avg(e.boardings) FILTER (d.service_day - e.service_day < 7) AS mean_7d,
       d.boardings / nullif(max(e.boardings) FILTER (d.service_day - e.service_day = 7), 0) AS week_ratio,
       sum(e.boardings) FILTER (e.service_day >= date_trunc('month', d.service_day)) AS month_to_date
FROM days d JOIN days e ON e.rte_id = d.rte_id AND e.service_day <= d.service_day
GROUP BY d.rte_id, d.service_day, d.boardings
