SELECT pollutant,
       CASE grouping(state, city, location_id)
           WHEN 7 THEN 'national' WHEN 3 THEN 'state' WHEN 1 THEN 'city' ELSE 'station'
       END AS level,
       state, city, location_id, avg(value) AS avg_value, count(*) AS row_count,
       count(DISTINCT location_id) AS stations
FROM ${placed_facts}
GROUP BY pollutant, ROLLUP (state, city, location_id)
