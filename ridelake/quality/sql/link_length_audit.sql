WITH moves AS (
    SELECT rte_id, stop_seq, lag(stop_id) OVER (PARTITION BY rte_id ORDER BY stop_seq) AS from_stop_id,
           stop_id AS to_stop_id, lnkg_len
    FROM current_route_stops QUALIFY from_stop_id <> to_stop_id
)
SELECT moves.*,
       2 * 6371000 * asin(sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
           + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))) AS straight_m,
       CASE WHEN coalesce(lnkg_len, -1) < 0 THEN 'no_length' WHEN straight_m ISNULL THEN 'unplaced_stop'
            WHEN lnkg_len < straight_m - 50 THEN 'too_short' END AS problem
FROM moves
LEFT JOIN current_stops a ON a.stop_id = from_stop_id AND a.located
LEFT JOIN current_stops b ON b.stop_id = to_stop_id AND b.located
WHERE problem NOTNULL
