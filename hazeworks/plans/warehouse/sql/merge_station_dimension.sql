WITH incoming AS (
    SELECT station.location_id, station.location_name, locality AS city,
           coalesce(${given_state station.state},
                    if(known.location_id IS NULL, 'Unknown', known.state)) AS state,
           country_name AS country, station.latitude, station.longitude
    FROM ${stations} AS station
    LEFT JOIN locations AS known ON known.location_id = station.location_id),
changed AS (
    SELECT * FROM incoming
    WHERE length(location_name) <= 255 AND length(city) <= 150
      AND coalesce(length(state), 0) <= 100 AND length(country) <= 100
    EXCEPT SELECT * FROM locations)
SELECT *, CASE WHEN location_id IN (SELECT location_id FROM locations) THEN 'updated'
               ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM locations ANTI JOIN changed USING (location_id)
