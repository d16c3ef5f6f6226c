WITH masters AS (
    SELECT dt, rte_nm, count(*) AS listed, list(rte_id) AS ids FROM typed_routes GROUP BY ALL
), variants AS (
    SELECT DISTINCT dt, rte_nm, rte_id, rte_nm_detail, true AS found FROM typed_passengers
), names AS (
    SELECT dt, rte_nm, coalesce(max(listed), 0) AS m, count(found) AS v,
           count(DISTINCT rte_id) FILTER (NOT coalesce(list_contains(ids, rte_id), false)) AS foreign_ids
    FROM masters FULL JOIN variants USING (dt, rte_nm)
    WHERE rte_nm NOTNULL AND dt IN (SELECT dt FROM bus_route INTERSECT SELECT dt FROM bus_stop_passenger)
    GROUP BY ALL
)
SELECT dt, rte_nm, m AS master_rows, v AS feed_variants, foreign_ids, m * greatest(v, 1) AS dim_rows,
       CASE WHEN m = 0 THEN 'feed_only' WHEN v = 0 THEN 'master_only' WHEN m * v = 1 THEN 'one_to_one'
            ELSE 'fan_out' END AS status
FROM names
