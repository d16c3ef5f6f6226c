SELECT base_ymd, base_ymd[1:4] AS year, base_ymd[5:6] AS month, base_ymd[7:8] AS day,
       dayofweek(service_day)::INT + 1 AS day_of_week, coalesce(isodow(service_day) > 5, false) AS is_weekend,
       DATE '2026-06-05' AS updated_at
FROM (SELECT DISTINCT crtr_dd AS base_ymd FROM bus_dong_passenger) LEFT JOIN valid_days USING (base_ymd)
