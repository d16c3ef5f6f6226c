SELECT * EXCLUDE dt, DATE '2026-06-05' AS updated_at, dt FROM typed_route_stops
