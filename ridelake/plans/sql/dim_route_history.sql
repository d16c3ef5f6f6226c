WITH snapshots AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS snapshot_no, lead(dt) OVER (ORDER BY dt) AS next_dt
    FROM (SELECT DISTINCT dt FROM bus_route)
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY rte_id, rte_nm, rte_type, dist ORDER BY dt) AS run
    FROM settled_routes JOIN snapshots USING (dt)
)
SELECT rte_id, min(dt) AS valid_from, last(next_dt ORDER BY dt) AS valid_to, valid_to ISNULL AS is_current,
       rte_nm, rte_type, dist
FROM runs GROUP BY rte_id, rte_nm, rte_type, dist, run
