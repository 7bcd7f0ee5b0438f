SELECT reading.*, location_id
FROM ${distinct_readings} AS reading LEFT JOIN ${listings} USING (sensor_id)
