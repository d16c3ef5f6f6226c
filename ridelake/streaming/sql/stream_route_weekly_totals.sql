WITH counting AS (
    FROM keyed_passengers WHERE dt - service_day <= 19
    QUALIFY row_number() OVER (
        PARTITION BY service_day, rte_id, stop_id ORDER BY dt DESC, gton_tnope DESC NULLS LAST) = 1
)
SELECT date_trunc('week', service_day)::DATE AS week_start, rte_id, count(*) AS stop_days,
       sum(gton_tnope::DOUBLE) AS boardings
FROM counting GROUP BY ALL
