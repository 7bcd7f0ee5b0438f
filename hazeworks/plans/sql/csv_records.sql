-- The well-formed records of the clean files, bound by header name.
WITH lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS record_no
    FROM (SELECT file_id,
                 [regexp_replace(text, '\r$', '')
                  FOR text IN regexp_extract_all(content, '("[^"]*"|[^"\n])+') IF text <> chr(13)]
                 AS found
          FROM processed_files)),
split AS (
    SELECT file_id, record_no,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^",])*,')] AS fields
    FROM lines),
bound AS (
    SELECT body.file_id, CAST(body.record_no AS INTEGER) AS record_no,
           map(header.fields, body.fields) AS field
    FROM split AS body JOIN split AS header
      ON header.file_id = body.file_id AND len(header.fields) = len(body.fields)
    WHERE header.record_no = 0 AND body.record_no > 0)
SELECT file_id, record_no, field['location_id'] AS location_id,
       field['location_name'] AS location_name, field['locality'] AS locality,
       field['state'] AS state, field['country_name'] AS country_name,
       field['latitude'] AS latitude, field['longitude'] AS longitude,
       field['sensor_id'] AS sensor_id, field['parameter'] AS parameter, field['units'] AS units,
       field['value'] AS value, field['coverage'] AS coverage,
       field['datetime_utc'] AS datetime_utc, field['datetime_local'] AS datetime_local,
       field['year'] AS year, field['month'] AS month, field['month_name'] AS month_name,
       field['day'] AS day, field['day_name'] AS day_name, field['hour'] AS hour,
       field['is_weekend'] AS is_weekend
FROM bound
