SELECT * FROM typed_route_stops
