WITH planned AS (
    SELECT portal_id, feed, dt, unnest(generate_series(1, total, 1000)) AS start_index,
           if(is_daily, target_ymd, NULL) AS target_ymd
    FROM extract_states WHERE total > 0
)
SELECT p.portal_id, p.feed, p.dt, p.start_index, p.start_index + 999 AS end_index, p.target_ymd,
       c.response_id NOTNULL AS fetched
FROM planned p LEFT JOIN counting_responses c
  ON c.portal_id = p.portal_id AND c.feed = p.feed AND c.dt = p.dt
 AND c.start_index = p.start_index AND c.end_index = p.start_index + 999
