SELECT line_no, ${clean_text location_name} AS location_name, ${clean_text locality} AS locality,
       ${clean_text country_name} AS country_name, ${clean_text provider_name} AS provider_name,
       ${clean_text timezone} AS timezone
FROM locations_raw
