WITH turned AS (
    SELECT *, abs(area) > 1e-10 AND (area < 0) = (ring_no = 0) AS was_reversed,
           if(was_reversed, list_reverse(ring), ring) AS oriented
    FROM shape_rings
)
SELECT dt, dong_id, polygon_no, ring_no, was_reversed,
       [p[1] FOR p IN oriented] AS lons, [p[2] FOR p IN oriented] AS lats
FROM typed_boundaries JOIN readable_shapes USING (geom_type, coordinates) JOIN turned USING (shape_id)
