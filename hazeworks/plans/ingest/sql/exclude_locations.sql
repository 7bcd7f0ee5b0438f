SELECT location_id, location_id = 3409327 AS denied FROM ${first_lines}
