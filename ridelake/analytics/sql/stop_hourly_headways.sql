SELECT stop_id, isodow(service_day) > 5 AS is_weekend, hour_of_day, count(DISTINCT service_day) AS day_count,
       count(DISTINCT rte_id) FILTER (calls > 0) AS route_count,
       sum(calls) FILTER (calls > 0) / day_count AS buses_per_hour, 60 / buses_per_hour AS headway_min
FROM hourly_calls GROUP BY stop_id, is_weekend, hour_of_day HAVING max(calls) > 0
