WITH headers AS (
    SELECT * EXCLUDE (body, items), len(items) AS n FROM feed_responses WHERE good
), standing AS (
    SELECT portal_id, feed, dt, now.response_id, now.fetched_at, seen.is_probe, seen.announced, seen.n
    FROM headers now JOIN headers seen USING (portal_id, feed, dt)
    WHERE (seen.fetched_at, seen.response_id) <= (now.fetched_at, now.response_id)
    QUALIFY row_number() OVER (
        PARTITION BY now.response_id, seen.start_index, seen.end_index
        ORDER BY seen.fetched_at DESC, seen.response_id DESC) = 1
), completions AS (
    SELECT portal_id, feed, dt, response_id, fetched_at FROM standing GROUP BY ALL
    HAVING max(announced) FILTER (is_probe AND announced > 0) = sum(n) FILTER (NOT is_probe)
)
SELECT portal_id, feed, dt, min(fetched_at) AS completed_at, total, records, complete
FROM extract_states LEFT JOIN completions USING (portal_id, feed, dt) GROUP BY ALL
