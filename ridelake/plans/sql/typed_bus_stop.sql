SELECT * FROM typed_stops
