SELECT portal_id, feed, dt, responses, bad_responses, total, records,
       len(generate_series(1, total, 1000)) - count(*) FILTER (
           start_index % 1000 = 1 AND start_index <= total AND end_index = start_index + 999) AS missing_pages,
       complete
FROM extract_states LEFT JOIN counting_responses USING (portal_id, feed, dt)
GROUP BY portal_id, feed, dt, responses, bad_responses, total, records, complete
