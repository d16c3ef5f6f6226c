WITH snapshots AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS snapshot_no, lead(dt) OVER (ORDER BY dt) AS next_dt
    FROM (SELECT DISTINCT dt FROM bus_stop)
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY stop_id, stop_nm, stop_type, stop_no, arr_info, lat, lot ORDER BY dt) AS run
    FROM settled_stops JOIN snapshots USING (dt)
)
SELECT stop_id, min(dt) AS valid_from, arg_max_null(next_dt, dt) AS valid_to, valid_to ISNULL AS is_current,
       stop_nm, stop_type, stop_no, arr_info, lat, lot
FROM runs GROUP BY stop_id, run, stop_nm, stop_type, stop_no, arr_info, lat, lot
