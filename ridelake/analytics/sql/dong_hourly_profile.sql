WITH means AS (
    SELECT dong_id, isodow(service_day) > 5 AS is_weekend, hour_of_day,
           count(boarded) AS day_count, avg(boarded) AS mean_boardings
    FROM hourly_area_boardings GROUP BY ALL
)
SELECT *, mean_boardings / nullif(sum(mean_boardings) OVER (PARTITION BY dong_id, is_weekend), 0) AS share,
       mean_boardings NOTNULL AND row_number() OVER (
           PARTITION BY dong_id, is_weekend ORDER BY mean_boardings DESC NULLS LAST, hour_of_day) = 1 AS is_peak
FROM means
