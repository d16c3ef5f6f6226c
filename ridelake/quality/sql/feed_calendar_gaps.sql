WITH days AS (
    SELECT unnest(generate_series(min(dt) - 5, max(dt) - 5, INTERVAL 1 DAY))::DATE AS service_day FROM daily_rows
), calendar AS (
    SELECT unnest(['bus_stop_passenger', 'bus_stop_trip_count', 'bus_dong_passenger']) AS table_name, service_day
    FROM days
), delays AS (
    SELECT table_name, service_day, (dt - service_day - 5)::INT AS delay
    FROM daily_rows JOIN valid_days USING (base_ymd)
)
SELECT table_name, service_day, count(*) FILTER (delay <= 0) AS on_time_rows, count(*) FILTER (delay > 0) AS late_rows,
       max(delay) AS max_delay_days,
       CASE WHEN min(delay) ISNULL THEN 'missing' WHEN min(delay) > 0 THEN 'late' ELSE 'on_time' END AS status
FROM calendar LEFT JOIN delays USING (table_name, service_day) GROUP BY ALL
