SELECT location_id, location_name, locality, state, sensor_id, parameter, units,
       instant AS datetime_utc, value
FROM (SELECT DISTINCT sensor_id, parameter, units, instant, value FROM ${on_time_readings})
LEFT JOIN ${links} USING (sensor_id)
