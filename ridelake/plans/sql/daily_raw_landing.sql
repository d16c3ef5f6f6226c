SELECT portal_id, feed, dt, e.target_ymd, complete AS landed, count(*) FILTER (complete AND wanted) AS landed_rows
FROM extract_states e LEFT JOIN extract_records USING (portal_id, feed, dt)
WHERE e.is_daily GROUP BY ALL
