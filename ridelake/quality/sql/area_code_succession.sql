WITH releases AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt FROM (SELECT DISTINCT dt FROM dong_boundary)
), retired AS (
    SELECT r.*, dong_id FROM releases r JOIN settled_boundaries b ON b.dt = previous_dt
    WHERE dong_id NOT IN (SELECT dong_id FROM settled_boundaries WHERE dt = r.dt)
), added AS (
    SELECT dt, dong_id FROM releases r JOIN settled_boundaries USING (dt)
    WHERE dong_id NOT IN (SELECT dong_id FROM settled_boundaries WHERE dt = r.previous_dt)
), outlines AS (
    SELECT DISTINCT dt, dong_id, list_sort([[x1, y1], [x2, y2]]) AS edge
    FROM settled_boundaries JOIN readable_shapes USING (geom_type, coordinates) JOIN shape_edges USING (shape_id)
), successors AS (
    SELECT r.dt, r.dong_id, now.dong_id AS successor_id, count(*) AS shared
    FROM retired r
    JOIN outlines was ON was.dt = r.previous_dt AND was.dong_id = r.dong_id
    JOIN (FROM outlines JOIN added USING (dt, dong_id)) now ON now.dt = r.dt AND now.edge = was.edge
    GROUP BY r.dt, r.dong_id, now.dong_id
    QUALIFY row_number() OVER (PARTITION BY r.dt, r.dong_id ORDER BY shared DESC, successor_id) = 1
)
SELECT dt, dong_id AS retired_id, successor_id, coalesce(shared, 0) AS shared_edges,
       coalesce(MAP {11060810: 11060920, 11160640: 11160751, 11160720: 11160761}[dong_id] = successor_id, false)
           AS mapped
FROM retired LEFT JOIN successors USING (dt, dong_id)
