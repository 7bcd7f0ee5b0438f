SELECT measurement_date, pollutant_display, ${reported avg(value)} AS daily_avg_value,
       count(DISTINCT location_id) AS reporting_stations
FROM measurements
GROUP BY ALL
ORDER BY measurement_date DESC, pollutant_display NULLS LAST
