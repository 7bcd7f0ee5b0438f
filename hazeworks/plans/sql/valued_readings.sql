-- The landed rows with a value, their numbers parsed.
SELECT * FROM (
    SELECT sensor_id, parameter, units, ${numeric value} AS value, datetime_utc, datetime_local,
           ${numeric coverage} AS coverage
    FROM measurements_raw)
WHERE value IS NOT NULL
