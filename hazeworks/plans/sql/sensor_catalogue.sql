-- One row per sensor of the known stations.
SELECT sensor.* EXCLUDE (response_id, position, fetch_id, page)
FROM ${sensor_records kept_pages} AS sensor
JOIN locations_raw AS line ON line.location_id = sensor.location_id
WHERE line.location_id <> 3409327
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY line_no, fetch_id, page, position) = 1
