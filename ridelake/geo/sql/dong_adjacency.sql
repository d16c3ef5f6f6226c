WITH outlines AS (
    SELECT DISTINCT dong_id, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM current_areas JOIN shape_edges USING (shape_id)
), borders AS (
    SELECT a.dong_id AS dong_id_a, b.dong_id AS dong_id_b, count(*) AS shared_edges,
           sum(2 * 6371000 * asin(sqrt(pow(sin(radians(q[2] - p[2]) / 2), 2)
               + cos(radians(p[2])) * cos(radians(q[2])) * pow(sin(radians(q[1] - p[1]) / 2), 2)))) AS border_m
    FROM outlines a JOIN outlines b USING (p, q) WHERE a.dong_id < b.dong_id GROUP BY ALL
), linking AS (
    SELECT least(a.dong_id, b.dong_id) AS dong_id_a, greatest(a.dong_id, b.dong_id) AS dong_id_b,
           count(DISTINCT rte_id) AS routes
    FROM current_links JOIN stop_areas a ON a.stop_id = from_stop_id JOIN stop_areas b ON b.stop_id = to_stop_id
    GROUP BY ALL
)
SELECT borders.*, coalesce(routes, 0) AS linking_routes FROM borders LEFT JOIN linking USING (dong_id_a, dong_id_b)
