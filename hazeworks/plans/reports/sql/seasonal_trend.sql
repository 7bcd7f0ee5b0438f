SELECT CAST(year(measurement_date) AS INTEGER) AS year,
       CASE WHEN month(measurement_date) BETWEEN 3 AND 5 THEN 'summer'
            WHEN month(measurement_date) BETWEEN 6 AND 9 THEN 'monsoon'
            WHEN month(measurement_date) BETWEEN 10 AND 11 THEN 'post_monsoon'
            ELSE 'winter' END AS season,
       pollutant, avg(value) AS avg_value, count(*) AS row_count
FROM measurements
GROUP BY ALL
