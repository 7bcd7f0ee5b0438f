SELECT * FROM ${sensor_catalogue}
