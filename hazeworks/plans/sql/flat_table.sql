-- The flat table after loading all clean files.
SELECT row_number() OVER (ORDER BY file_id, record_no) AS id,
       ${whole_number location_id BIGINT} AS location_id,
       ${csv_text location_name} AS location_name, ${csv_text locality} AS locality,
       ${csv_text state} AS state, ${csv_text country_name} AS country_name,
       ${numeric latitude} AS latitude, ${numeric longitude} AS longitude,
       ${whole_number sensor_id BIGINT} AS sensor_id,
       ${csv_text parameter} AS parameter, ${csv_text units} AS units,
       ${numeric value} AS value, ${numeric coverage} AS coverage,
       ${instant datetime_utc} AS datetime_utc, ${wall_clock datetime_local} AS datetime_local,
       ${whole_number year INTEGER} AS year, ${whole_number month INTEGER} AS month,
       ${csv_text month_name} AS month_name, ${whole_number day INTEGER} AS day,
       ${csv_text day_name} AS day_name, ${whole_number hour INTEGER} AS hour,
       ${weekend_field} AS is_weekend
FROM ${csv_records}
