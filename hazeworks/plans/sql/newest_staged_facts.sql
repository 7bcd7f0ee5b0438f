-- The newest valid staged row of each key.
SELECT * EXCLUDE (batch_no), count(*) OVER same_key AS versions
FROM measurement_batches
WHERE sensor_id IS NOT NULL AND measurement_date IS NOT NULL AND isfinite(value)
  AND location_id IN (SELECT location_id FROM locations)
  AND length(pollutant) <= 50 AND coalesce(length(pollutant_display), 0) <= 50
  AND coalesce(length(units), 0) <= 30 AND coalesce(length(month_name), 0) <= 20
  AND coalesce(length(weekday), 0) <= 20
WINDOW same_key AS (PARTITION BY location_id, sensor_id, measurement_date, pollutant)
QUALIFY row_id = max(row_id) OVER same_key
