WITH sizes AS (
    SELECT dong_id, sum(if(ring_no = 0, 1, -1) * abs(area)) * pow(111.195, 2) * cos(radians(
               (min(list_min([p[2] FOR p IN ring])) + max(list_max([p[2] FOR p IN ring]))) / 2)) AS area_km2
    FROM current_areas JOIN shape_rings USING (shape_id) GROUP BY dong_id
)
SELECT dong_id, area_km2, count(DISTINCT stop_id) AS stop_count, count(DISTINCT rte_id) AS route_count,
       if(area_km2 < 0.0001, NULL, stop_count / area_km2) AS stops_per_km2
FROM sizes LEFT JOIN stop_areas USING (dong_id) LEFT JOIN current_route_stops USING (stop_id)
GROUP BY dong_id, area_km2
