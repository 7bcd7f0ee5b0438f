SELECT count(*) AS row_count, count(DISTINCT location_id) AS stations,
       count(DISTINCT sensor_id) AS sensors
FROM ${listings}
