WITH layouts AS (
    SELECT portal_id, feed, dt, list_distinct(json_keys(record)) AS found, fields
    FROM extract_records JOIN declared_fields USING (feed)
), drift AS (
    SELECT portal_id, feed, dt, unnest([f FOR f IN found IF f NOT IN fields]) AS field_name, 'unknown' AS drift_kind
    FROM layouts
    UNION ALL
    SELECT portal_id, feed, dt, unnest([f FOR f IN fields IF f NOT IN found]), 'missing' FROM layouts
)
SELECT portal_id, feed, dt, field_name, drift_kind, count(*) AS affected_records, records
FROM drift JOIN extract_states USING (portal_id, feed, dt) GROUP BY ALL
