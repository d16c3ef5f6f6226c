SELECT * FROM stop_distances WHERE stop_id_a < stop_id_b AND distance_m <= 300
