WITH supply AS (
    SELECT service_day, dong_id, hour_of_day, sum(calls) AS calls
    FROM hourly_calls JOIN stop_areas USING (stop_id) GROUP BY ALL
)
SELECT dong_id, hour_of_day, coalesce(sum(boarded), 0) AS boardings, coalesce(sum(calls), 0) AS bus_calls,
       if(bus_calls > 0, boardings / bus_calls, NULL) AS boardings_per_call,
       boardings > 0 AND bus_calls <= 0 AS unserved
FROM hourly_area_boardings LEFT JOIN supply USING (service_day, dong_id, hour_of_day)
WHERE service_day IN (SELECT service_day FROM settled_trips) GROUP BY dong_id, hour_of_day
