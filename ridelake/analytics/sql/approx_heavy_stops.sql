WITH stops AS (
    SELECT date_trunc('month', service_day)::DATE AS service_month, stop_id, sum(gton_tnope::DOUBLE) AS boardings
    FROM settled_passengers WHERE gton_tnope > 0 GROUP BY ALL
)
SELECT *, sum(boardings) OVER (PARTITION BY service_month) AS month_boardings
FROM stops QUALIFY boardings >= 0.001 * month_boardings
