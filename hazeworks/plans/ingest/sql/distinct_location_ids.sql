SELECT location_id, line_no AS first_line FROM ${first_lines}
