WITH incoming AS (
    SELECT station.location_id, station.location_name, locality AS city,
           coalesce(${given_state station.state},
                    if(known.location_id IS NULL, 'Unknown', known.state)) AS state,
           country_name AS country, station.latitude, station.longitude
    FROM ${stations} AS station
    LEFT JOIN locations AS known ON known.location_id = station.location_id),
dimension AS (
    SELECT location_id, location_name[:255] AS location_name, city[:150] AS city,
           state[:100] AS state, country[:100] AS country, latitude, longitude,
           greatest(length(incoming.location_name) - 255, length(incoming.city) - 150,
                    length(incoming.state) - 100, length(incoming.country) - 100) > 0 AS text_cut
    FROM incoming
    UNION ALL
    SELECT *, false FROM locations ANTI JOIN incoming USING (location_id)),
facts AS (
    SELECT location_id, pollutant, coalesce(loaded.value, known.value) AS value,
           loaded.value IS NOT NULL AS is_loaded, known.id IS NOT NULL AS was_stored
    FROM (SELECT * FROM ${daily_facts} WHERE length(pollutant) <= 50) AS loaded
    FULL JOIN measurements AS known USING (location_id, sensor_id, measurement_date, pollutant))
SELECT dimension.*, count(pollutant) AS facts,
       count(*) FILTER (is_loaded AND NOT was_stored) AS facts_added,
       count(*) FILTER (is_loaded AND was_stored) AS facts_replaced,
       avg(value) FILTER (pollutant = 'pm25') AS avg_pm25
FROM dimension LEFT JOIN facts USING (location_id)
GROUP BY ALL
