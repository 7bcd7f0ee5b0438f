SELECT line_no, coalesce(place_state, 'Unknown') AS place_state
FROM locations_raw LEFT JOIN ${position_states locations_raw} USING (line_no)
