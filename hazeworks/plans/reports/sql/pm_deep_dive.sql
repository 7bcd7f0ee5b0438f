SELECT *, CASE WHEN round(avg_pm10, 10) <> 0 THEN avg_pm25 / avg_pm10 END AS pm_ratio
FROM (SELECT city, state, CAST(year(measurement_date) AS INTEGER) AS year,
             CAST(month(measurement_date) AS INTEGER) AS month,
             avg(value) FILTER (pollutant = 'pm25') AS avg_pm25,
             avg(value) FILTER (pollutant = 'pm10') AS avg_pm10
      FROM ${placed_facts} WHERE pollutant IN ('pm25', 'pm10') GROUP BY ALL)
