-- The flat sensor records of the $1.
SELECT response_id, position, fetch_id, page, location_id,
       CAST(record->>'id' AS BIGINT) AS sensor_id, record->>'name' AS sensor_name,
       CAST(record->>'$.parameter.id' AS BIGINT) AS parameter_id,
       record->>'$.parameter.name' AS parameter_name,
       record->>'$.parameter.displayName' AS parameter_display_name,
       record->>'$.parameter.units' AS units,
       record->>'$.datetimeFirst.utc' AS datetime_first,
       record->>'$.datetimeLast.utc' AS datetime_last
FROM ${records $1 sensor_pages}
