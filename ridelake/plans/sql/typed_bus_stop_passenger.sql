SELECT * FROM typed_passengers
