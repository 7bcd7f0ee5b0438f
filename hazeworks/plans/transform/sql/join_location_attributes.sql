SELECT station.* EXCLUDE (sensor_id), reading.sensor_id, parameter, units, value, coverage,
       datetime_utc, datetime_local
FROM ${distinct_readings} AS reading
LEFT JOIN ${listings} AS station ON station.sensor_id = reading.sensor_id
