WITH facts AS (SELECT * FROM ${placed_facts} WHERE state <> 'Unknown'),
centres AS (
    SELECT state, pollutant, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM (SELECT DISTINCT state, pollutant, location_id, latitude, longitude FROM facts)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT *
FROM (SELECT state, pollutant, avg(value) AS avg_value, count(DISTINCT location_id) AS stations
      FROM facts GROUP BY ALL)
LEFT JOIN centres USING (state, pollutant)
