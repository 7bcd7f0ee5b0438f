WITH steps AS (
    SELECT *, lead(measurement_date) OVER series - measurement_date AS step,
           lead(value) OVER series - value AS rise
    FROM measurements
    WINDOW series AS (PARTITION BY location_id, sensor_id, pollutant ORDER BY measurement_date))
SELECT location_id, sensor_id, pollutant, measurement_date, value, false AS filled FROM measurements
UNION ALL
SELECT location_id, sensor_id, pollutant, measurement_date + ahead,
       value + rise * ahead / step, true
FROM steps, (VALUES (1), (2), (3)) AS days (ahead)
WHERE step <= 4 AND ahead < step
