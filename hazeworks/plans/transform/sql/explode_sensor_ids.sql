SELECT sensor_id, location_id FROM ${listings}
