SELECT sensor_id, value, coverage, ${numeric value} AS parsed_value,
       ${numeric coverage} AS parsed_coverage
FROM measurements_raw
