WITH names AS (SELECT portal_id, feed, dt, unnest(json_keys(record)) AS name FROM extract_records WHERE NOT is_daily)
SELECT portal_id, feed, dt, complete AS landed, if(complete, records, 0) AS landed_rows,
       count(DISTINCT name) FILTER (complete) AS field_count
FROM extract_states LEFT JOIN names USING (portal_id, feed, dt)
WHERE NOT is_daily GROUP BY ALL
