-- The monthly fine-particle mean of each station with a position.
SELECT location_id, latitude, longitude, ${month_start} AS month_start, avg(value) AS avg_pm25
FROM ${placed_facts} AS fact
WHERE pollutant = 'pm25' AND ${on_globe fact}
GROUP BY ALL
