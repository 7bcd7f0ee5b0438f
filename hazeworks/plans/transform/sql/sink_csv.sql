SELECT sensor_id, ${csv_text parameter} AS parameter, ${csv_text units} AS units,
       ${csv_text value} AS value, ${csv_text datetime_utc} AS datetime_utc,
       ${csv_text datetime_local} AS datetime_local, ${csv_text coverage} AS coverage
FROM measurements_raw
