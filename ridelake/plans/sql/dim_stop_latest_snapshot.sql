SELECT stop_id, stop_nm, stop_type, stop_no, arr_info, lat, lot, dt AS snapshot_dt, listings
FROM current_stops JOIN (SELECT dt, stop_id, count(*) AS listings FROM typed_stops GROUP BY ALL) USING (dt, stop_id)
