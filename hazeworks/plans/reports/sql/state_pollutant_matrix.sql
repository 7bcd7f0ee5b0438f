SELECT state,
       avg(value) FILTER (pollutant = 'pm25') AS pm25,
       avg(value) FILTER (pollutant = 'pm10') AS pm10,
       avg(value) FILTER (pollutant = 'no2') AS no2,
       avg(value) FILTER (pollutant = 'so2') AS so2,
       avg(value) FILTER (pollutant = 'co') AS co,
       avg(value) FILTER (pollutant = 'o3') AS o3
FROM ${placed_facts}
WHERE state <> 'Unknown'
GROUP BY state
