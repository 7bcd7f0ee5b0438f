WITH readings AS (
    SELECT DISTINCT sensor_id, ${pollutant_code} AS pollutant, units, wall_clock, value
    FROM ${timed_readings wall_clock} WHERE value >= 0 AND pollutant IS NOT NULL),
hours AS (
    SELECT sensor_id, pollutant, units, date_trunc('hour', wall_clock) AS hour_start,
           avg(value) AS level
    FROM readings GROUP BY ALL)
SELECT pollutant, units, isodow(hour_start) >= 6 AS is_weekend,
       CAST(hour(hour_start) AS INTEGER) AS hour, avg(level) AS avg_value,
       count(*) AS sensor_hours, count(DISTINCT sensor_id) AS sensors
FROM hours
GROUP BY ALL
