WITH stored AS (
    SELECT 'fact_' || table_name AS table_name, dt, base_ymd, measure FROM daily_rows
    UNION ALL SELECT DISTINCT 'dim_date', dt, crtr_dd, NULL FROM bus_dong_passenger
)
SELECT table_name, dt, count(*) AS row_count, count(DISTINCT base_ymd) AS day_count,
       sum(measure::DOUBLE) AS measure_sum, DATE '2026-06-05' AS updated_at
FROM stored GROUP BY ALL
