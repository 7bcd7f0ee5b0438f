SELECT * FROM (
    SELECT location_name, city, state, pollutant_display, ${reported avg(value)} AS avg_value,
           ${reported max(value)} AS peak_value, count(*) AS reading_count
    FROM ${placed_facts} GROUP BY ALL)
WHERE reading_count >= 5
ORDER BY avg_value DESC, location_name, city, state, pollutant_display
LIMIT 25
