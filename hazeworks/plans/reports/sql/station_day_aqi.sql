SELECT location_id, measurement_date, max(sub_index) AS aqi,
       first(pollutant ORDER BY round(sub_index, 9) DESC, pollutant) AS dominant_pollutant,
       count(DISTINCT pollutant) AS pollutant_count
FROM ${sub_indexes}
GROUP BY ALL
