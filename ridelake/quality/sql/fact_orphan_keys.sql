WITH used AS (
    SELECT table_name, if(table_name = 'bus_dong_passenger', 'dong_id', 'stop_id') AS id_column, id AS id_value, dt
    FROM daily_rows
    UNION ALL SELECT table_name, 'rte_id', rte_id, dt FROM daily_rows
), known AS (
    SELECT 'rte_id' AS id_column, rte_id AS id_value, dt AS snapshot FROM typed_routes
    UNION SELECT 'stop_id', stop_id, dt FROM typed_stops
    UNION SELECT 'dong_id', dong_id, dt FROM typed_boundaries
), dated AS (
    SELECT *, (SELECT max(snapshot) FROM known k WHERE k.id_column = u.id_column AND snapshot <= u.dt) AS snapshot
    FROM used u WHERE id_value NOTNULL
)
SELECT table_name, id_column, id_value, count(*) AS orphan_rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM dated ANTI JOIN known USING (id_column, id_value, snapshot) GROUP BY ALL
