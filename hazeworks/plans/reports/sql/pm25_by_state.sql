SELECT state, ${reported avg(value)} AS avg_pm25, ${reported min(value)} AS min_pm25,
       ${reported max(value)} AS max_pm25, count(DISTINCT location_id) AS station_count
FROM ${placed_facts}
WHERE pollutant = 'pm25' AND state <> 'Unknown'
GROUP BY ALL
ORDER BY avg_pm25 DESC, state
