SELECT pollutant_display, year, month, month_name, ${reported avg(value)} AS avg_value,
       count(*) AS reading_count
FROM measurements
GROUP BY ALL
ORDER BY ALL
