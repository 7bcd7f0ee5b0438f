SELECT year, month, month_name, pollutant_display, ${reported avg(value)} AS monthly_avg_value,
       count(DISTINCT location_id) AS reporting_stations
FROM measurements
GROUP BY ALL
ORDER BY year NULLS LAST, month NULLS LAST, pollutant_display NULLS LAST
