SELECT national_avg_pm25, national_avg_pm10, (SELECT count(*) FROM locations) AS total_stations,
       city, state, avg_pm25 AS city_avg_pm25, earliest_date, latest_date
FROM (SELECT ${reported avg(pm25)} AS national_avg_pm25, ${reported avg(pm10)} AS national_avg_pm10,
             min(measurement_date) AS earliest_date, max(measurement_date) AS latest_date
      FROM (SELECT measurement_date, CASE WHEN pollutant = 'pm25' THEN value END AS pm25,
                   CASE WHEN pollutant = 'pm10' THEN value END AS pm10
            FROM measurements))
LEFT JOIN ${worst_cities 1} ON true
