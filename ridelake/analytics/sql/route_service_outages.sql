WITH days AS (
    SELECT rte_id, service_day, max(bus_opr) > 0 AS working FROM settled_trips WHERE bus_opr NOTNULL GROUP BY ALL
), runs AS (
    SELECT *, sum(working::INT) OVER route AS run, lead(service_day) OVER route AS next_day
    FROM days WINDOW route AS (PARTITION BY rte_id ORDER BY service_day)
)
SELECT rte_id, min(service_day) AS first_day, max(service_day) AS last_day, count(*) AS idle_days,
       arg_max_null(next_day, service_day) AS resumed_on
FROM runs WHERE NOT working GROUP BY rte_id, run
