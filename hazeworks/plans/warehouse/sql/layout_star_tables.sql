SELECT pollutant, year, month, count(*) AS row_count, count(DISTINCT location_id) AS stations,
       min(measurement_date) AS first_date, max(measurement_date) AS last_date,
       avg(value) AS avg_value
FROM measurements
GROUP BY ALL
