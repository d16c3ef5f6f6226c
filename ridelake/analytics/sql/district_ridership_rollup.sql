WITH placed AS (
    SELECT date_trunc('month', service_day)::DATE AS service_month, coalesce(sido_nm, '(unknown)') AS sido_nm,
           coalesce(sgg_nm, '(unknown)') AS sgg_nm, dong_id, bus_psng
    FROM settled_area_boardings LEFT JOIN current_boundaries USING (dong_id)
)
SELECT service_month,
       CASE grouping(sido_nm, sgg_nm, dong_id) WHEN 0 THEN 'dong' WHEN 1 THEN 'district' WHEN 3 THEN 'province'
            ELSE 'all' END AS area_level,
       sido_nm, sgg_nm, dong_id, count(DISTINCT dong_id) AS dong_count, sum(bus_psng::DOUBLE) AS boardings
FROM placed GROUP BY service_month, ROLLUP (sido_nm, sgg_nm, dong_id)
