WITH calls AS (
    SELECT stop_id, service_day + 7 AS service_day, sum(bus_opr::DOUBLE) AS bus_calls_lag_7
    FROM settled_trips GROUP BY ALL
), lagged AS (
    SELECT d.stop_id, d.service_day, d.boardings,
           dayofweek(d.service_day)::INT + 1 AS day_of_week, isodow(d.service_day) > 5 AS is_weekend,
           max(e.boardings) FILTER (d.service_day - e.service_day = 7) AS lag_7,
           max(e.boardings) FILTER (d.service_day - e.service_day = 14) AS lag_14,
           avg(e.boardings) FILTER (d.service_day - e.service_day BETWEEN 5 AND 32) AS mean_28
    FROM stop_day_boardings d JOIN stop_day_boardings e USING (stop_id) GROUP BY ALL
), dated AS (
    SELECT *, (SELECT max(m.dt) FROM bus_stop m WHERE m.dt <= service_day) AS dt FROM lagged
)
SELECT dated.* EXCLUDE dt, bus_calls_lag_7, stop_type
FROM dated LEFT JOIN calls USING (stop_id, service_day) LEFT JOIN settled_stops USING (stop_id, dt)
