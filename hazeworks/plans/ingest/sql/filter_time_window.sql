SELECT * REPLACE (${utc landed_at} AS landed_at) FROM measurements_raw
WHERE year(${instant datetime_utc}) = 2024
