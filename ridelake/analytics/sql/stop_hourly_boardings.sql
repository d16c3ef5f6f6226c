WITH weights AS (
    SELECT *, calls / sum(calls) OVER (PARTITION BY service_day, rte_id, stop_id) AS weight
    FROM hourly_calls WHERE calls > 0
), spread AS (
    SELECT stop_id, coalesce(hour_of_day, -1) AS hour_of_day, sum(gton_tnope::DOUBLE * coalesce(weight, 1)) AS boardings
    FROM settled_passengers LEFT JOIN weights USING (service_day, rte_id, stop_id)
    WHERE gton_tnope > 0 GROUP BY ALL
)
SELECT *, boardings / sum(boardings) OVER (PARTITION BY stop_id) AS share FROM spread
