SELECT sensor_id FROM ${listed_sensors} ORDER BY sensor_id LIMIT 100
