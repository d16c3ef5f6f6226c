SELECT stop_id, CASE WHEN NOT located THEN 'unlocated' WHEN dong_id ISNULL THEN 'outside' ELSE 'matched' END AS status,
       dong_id, sido_nm, sgg_nm
FROM current_stops LEFT JOIN stop_areas USING (stop_id) LEFT JOIN current_areas USING (dong_id)
