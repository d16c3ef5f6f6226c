SELECT rte_nm, rte_id AS rte_id_1, passenger_rte_id AS rte_id_2, rte_type, dist, DATE '2026-06-05' AS updated_at,
       regexp_extract(rte_nm_detail, '.*\((\S+)~(\S+)\)', 1) AS rte_start,
       regexp_extract(rte_nm_detail, '.*\((\S+)~(\S+)\)', 2) AS rte_end, dt
FROM matched_routes
