SELECT * FROM typed_routes
