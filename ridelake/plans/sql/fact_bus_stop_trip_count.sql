SELECT * EXCLUDE (stop_seq, dt), DATE '2026-06-05' AS updated_at, dt FROM typed_trips
