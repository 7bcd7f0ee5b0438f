SELECT line_no, location_id, location_name, state, state_source FROM ${enriched_stations}
