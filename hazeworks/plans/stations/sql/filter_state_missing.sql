SELECT line_no, location_id, location_name, state FROM locations_raw
WHERE ${given_state state} IS NULL
