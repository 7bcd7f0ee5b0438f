SELECT parameter, units, pollutant,
       coalesce(labels.pollutant_display, upper(pollutant)) AS pollutant_display,
       labels.pollutant IS NOT NULL AS known,
       count(*) AS row_count, count(DISTINCT sensor_id) AS sensors
FROM (SELECT *, ${pollutant_code} AS pollutant FROM measurements_raw)
LEFT JOIN pollutants AS labels USING (pollutant)
GROUP BY ALL
