SELECT * FROM ${first_lines}
