SELECT * FROM typed_area_boardings
