-- The $1 cities with the highest mean fine-particle level.
SELECT * FROM (
    SELECT city, state, ${reported avg(value)} AS avg_pm25,
           count(DISTINCT location_id) AS station_count, count(*) AS reading_count
    FROM ${placed_facts} WHERE pollutant = 'pm25' GROUP BY ALL)
WHERE reading_count >= 5
ORDER BY avg_pm25 DESC, city NULLS LAST, state NULLS LAST
LIMIT $1
