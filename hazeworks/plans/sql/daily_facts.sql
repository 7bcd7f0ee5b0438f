-- The daily facts that the two extracts give.
WITH readings AS (
    SELECT location_id, sensor_id, ${pollutant_code} AS pollutant, value, units,
           CAST(${wall_clock datetime_local} AS DATE) AS measurement_date
    FROM ${distinct_readings} JOIN ${links} USING (sensor_id))
SELECT location_id, sensor_id, pollutant,
       coalesce(any_value(pollutant_display), upper(pollutant)) AS pollutant_display,
       avg(value) AS value, min(units) AS units, min(value) AS min_value, max(value) AS max_value,
       least(100, 100 * count(*) / 24) AS coverage_percent, measurement_date,
       CAST(year(measurement_date) AS INTEGER) AS year,
       CAST(month(measurement_date) AS INTEGER) AS month, monthname(measurement_date) AS month_name,
       CAST(day(measurement_date) AS INTEGER) AS day, dayname(measurement_date) AS weekday
FROM readings LEFT JOIN pollutants USING (pollutant)
WHERE pollutant IS NOT NULL AND measurement_date IS NOT NULL
GROUP BY location_id, sensor_id, pollutant, measurement_date
