-- The distinct readings of listed sensors in the default window.
SELECT DISTINCT * EXCLUDE (response_id, position) FROM ${reading_records kept_pages}
WHERE sensor_id IN ${listed_sensors} AND year(${instant datetime_utc}) = 2024
