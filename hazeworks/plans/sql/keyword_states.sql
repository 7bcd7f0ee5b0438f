-- The first keyword rule that each line's name holds.
SELECT line_no, location_id, arg_min(term, priority) AS keyword,
       arg_min(rule.state, priority) AS state
FROM locations_raw, state_rules AS rule
WHERE kind = 'keyword' AND contains(lower(location_name), term)
GROUP BY line_no, location_id
