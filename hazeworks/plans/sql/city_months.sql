-- The monthly city summary of the facts $1 and the stations $2.
SELECT city, state, pollutant_display, year, month, month_name,
       ${reported avg(value)} AS avg_value, ${reported max(value)} AS max_value,
       count(*) AS reading_count
FROM $1 JOIN $2 USING (location_id)
GROUP BY ALL
