SELECT line_no, location_id, locality,
       coalesce((SELECT arg_min(rule.state, priority) FROM state_rules AS rule
                 WHERE kind = 'city' AND term = locality), 'Unknown') AS state
FROM locations_raw
