-- Readable shapes, their cleaned rings and edges, the release checks and the area of each stop.
-- Shapes are identified by their text, and edges are compared by brute force.

readable_shapes AS (
    SELECT geom_type, coordinates, md5(geom_type || coordinates) AS shape_id,
           TRY_CAST(TRY_CAST(nested AS JSON) AS DOUBLE[][][][]) AS polygons
    FROM (
        SELECT DISTINCT geom_type, coordinates,
               if(geom_type = 'Polygon', '[' || coordinates || ']', coordinates) AS nested
        FROM dong_boundary WHERE geom_type IN ('Polygon', 'MultiPolygon') AND json_valid(coordinates)
    )
    WHERE nested.regexp_replace('\s', '', 'g').regexp_replace('\[[-+.eE\d]+,[-+.eE\d]+\]', 'P', 'g')
                .regexp_replace('\[P(,P)*\]', 'R', 'g').regexp_replace('\[R(,R)*\]', 'G', 'g')
                .regexp_full_match('\[G(,G)*\]')
)

shape_rings AS (
    SELECT *, coalesce(list_sum([
               (ring[i][1] - ring[1][1]) * (ring[i + 1][2] - ring[1][2])
               - (ring[i + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2])
               FOR i IN range(1, len(ring))]), 0) / 2 AS area
    FROM (
        SELECT *, if(kept[1] = kept[-1], kept, list_append(kept, kept[1])) AS ring
        FROM (
            SELECT *, [points[i] FOR i IN range(1, len(points) + 1) IF i = 1 OR points[i] <> points[i - 1]] AS kept
            FROM (
                SELECT shape_id, polygon_no, generate_subscripts(rings, 1)::INT - 1 AS ring_no, unnest(rings) AS points
                FROM (
                    SELECT shape_id, generate_subscripts(polygons, 1)::INT - 1 AS polygon_no, unnest(polygons) AS rings
                    FROM readable_shapes
                )
            )
        )
    )
)

shape_edges AS (
    SELECT shape_id, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT shape_id, polygon_no, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM shape_rings)
    WHERE b NOTNULL
)

current_areas AS (
    SELECT dong_id, sido_nm, sgg_nm, shape_id
    FROM current_boundaries JOIN readable_shapes USING (geom_type, coordinates)
)

stop_areas AS (
    SELECT stop_id, min(dong_id) AS dong_id
    FROM (
        SELECT stop_id, dong_id
        FROM current_areas JOIN shape_edges USING (shape_id)
        JOIN current_stops ON y >= least(y1, y2) AND y < greatest(y1, y2)
        WHERE located AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        GROUP BY ALL HAVING count(*) % 2 = 1
    )
    GROUP BY ALL
)
