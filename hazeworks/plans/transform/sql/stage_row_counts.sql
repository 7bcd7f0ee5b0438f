WITH listings AS (SELECT sensor_id, location_id FROM ${listings}),
readings AS ${distinct_readings},
mapped AS (SELECT * FROM readings LEFT JOIN listings USING (sensor_id))
SELECT 'locations_read' AS stage, count(*) AS row_count FROM locations_raw
UNION ALL SELECT 'readings_read', count(*) FROM measurements_raw
UNION ALL SELECT 'locations_clean', count(*) FROM ${first_lines}
UNION ALL SELECT 'sensor_map', count(*) FROM listings
UNION ALL SELECT 'map_stations', count(DISTINCT location_id) FROM listings
UNION ALL SELECT 'map_sensors', count(DISTINCT sensor_id) FROM listings
UNION ALL SELECT 'readings_clean', count(*) FROM readings
UNION ALL SELECT 'after_sensor_join', count(*) FROM mapped
UNION ALL SELECT 'after_station_join', count(*)
          FROM mapped LEFT JOIN ${first_lines} USING (location_id)
