-- Every line of the extract with its state and the source of it.
WITH named AS ${keyword_states},
unresolved AS (
    SELECT * FROM locations_raw ANTI JOIN named USING (line_no) WHERE ${given_state state} IS NULL)
SELECT line.* EXCLUDE (state),
       coalesce(${given_state line.state}, named.state, place_state, 'Unknown') AS state,
       CASE WHEN ${given_state line.state} IS NOT NULL THEN 'given'
            WHEN named.state IS NOT NULL THEN 'keyword'
            WHEN place_state IS NOT NULL THEN 'coordinates'
            ELSE 'none' END AS state_source
FROM locations_raw AS line
LEFT JOIN named ON named.line_no = line.line_no
LEFT JOIN ${position_states unresolved} AS placed ON placed.line_no = line.line_no
