WITH crossing AS (
    SELECT shape_id, count(DISTINCT (polygon_no, ring_no))::INT AS crossed
    FROM shape_edges a JOIN shape_edges b USING (shape_id, polygon_no, ring_no)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
    GROUP BY ALL
), counts AS (
    SELECT shape_id, count(DISTINCT polygon_no)::INT AS polygon_count, count(*)::INT AS ring_count,
           sum(len(points))::INT AS point_count, count(*) FILTER (points[1] <> points[-1])::INT AS unclosed_rings,
           sum(len(points) - len(kept))::INT AS repeated_points, count(*) FILTER (abs(area) <= 1e-10)::INT AS flat_rings
    FROM shape_rings GROUP BY ALL
)
SELECT dt, dong_id, shape_id NOTNULL AS readable, counts.* EXCLUDE shape_id,
       if(readable, coalesce(crossed, 0), NULL) AS crossing_rings,
       readable AND unclosed_rings + repeated_points + flat_rings + crossing_rings = 0 AS is_valid
FROM typed_boundaries LEFT JOIN readable_shapes USING (geom_type, coordinates)
LEFT JOIN counts USING (shape_id) LEFT JOIN crossing USING (shape_id)
