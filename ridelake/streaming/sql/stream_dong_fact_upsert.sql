SELECT service_day, dong_id, dt, COLUMNS('^bus_psng') FROM settled_area_boardings
