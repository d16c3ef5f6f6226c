SELECT table_name, dt, count(*) AS row_count, count(DISTINCT id) AS id_count,
       sum(measure::DOUBLE) AS measure_sum, count(*) - count(measure) AS measure_nulls
FROM daily_rows GROUP BY ALL
