SELECT * FROM (
    SELECT row_id,
           unnest([
               CASE WHEN location_id IS NULL THEN 'null_location_id' END,
               CASE WHEN sensor_id IS NULL THEN 'null_sensor_id' END,
               CASE WHEN pollutant IS NULL THEN 'null_pollutant' END,
               CASE WHEN value IS NULL THEN 'null_value' END,
               CASE WHEN measurement_date IS NULL THEN 'null_measurement_date' END,
               CASE WHEN NOT isfinite(value) THEN 'not_finite_value' END,
               CASE WHEN location_id IS NOT NULL
                     AND location_id NOT IN (SELECT location_id FROM locations)
                    THEN 'unknown_station' END,
               CASE WHEN length(pollutant) > 50 THEN 'long_pollutant' END,
               CASE WHEN length(pollutant_display) > 50 THEN 'long_pollutant_display' END,
               CASE WHEN length(units) > 30 THEN 'long_units' END,
               CASE WHEN length(month_name) > 20 THEN 'long_month_name' END,
               CASE WHEN length(weekday) > 20 THEN 'long_weekday' END,
               CASE WHEN first_row < row_id THEN 'repeated_key' END,
               CASE WHEN id IS NOT NULL THEN 'stored_key' END]) AS rule,
           batch_no
    FROM measurement_batches
    NATURAL LEFT JOIN (
        SELECT location_id, sensor_id, measurement_date, pollutant, min(row_id) AS first_row
        FROM measurement_batches GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT location_id, sensor_id, measurement_date, pollutant, id FROM measurements))
WHERE rule IS NOT NULL
