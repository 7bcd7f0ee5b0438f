SELECT id, location_id, location_name, city, state, pollutant, measurement_date, value, units
FROM ${placed_facts}
WHERE measurement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-15'
  AND pollutant IN ('pm25', 'pm10')
  AND city IN (SELECT term FROM state_rules WHERE kind = 'city')
  AND state IN (SELECT state FROM state_rules WHERE kind = 'city')
