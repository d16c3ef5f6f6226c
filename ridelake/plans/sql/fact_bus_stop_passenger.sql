SELECT base_ymd, rte_id, stop_id, gton_tnope, gtoff_tnope, DATE '2026-06-05' AS updated_at, dt FROM typed_passengers
