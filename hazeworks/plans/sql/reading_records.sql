-- The flat reading records of the $1.
SELECT response_id, position, sensor_id, record->>'$.parameter.name' AS parameter,
       record->>'$.parameter.units' AS units, CAST(record->>'value' AS DOUBLE) AS value,
       record->>'$.period.datetimeFrom.utc' AS datetime_utc,
       record->>'$.period.datetimeFrom.local' AS datetime_local,
       CAST(record->>'$.coverage.percentCoverage' AS DOUBLE) AS coverage
FROM ${records $1 measurement_pages}
