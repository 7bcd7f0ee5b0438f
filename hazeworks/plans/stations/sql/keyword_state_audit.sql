WITH whole_words AS (
    SELECT line_no, arg_min(term, priority) AS word_keyword,
           arg_min(rule.state, priority) AS word_state
    FROM locations_raw, state_rules AS rule
    WHERE kind = 'keyword' AND CASE WHEN contains(lower(location_name), term) THEN regexp_matches(
        lower(location_name),
        '(^|[^\p{L}\p{Nd}])' || regexp_escape(term) || '($|[^\p{L}\p{Nd}])') END
    GROUP BY line_no)
SELECT *, word_state IS DISTINCT FROM state AS differs
FROM ${keyword_states} LEFT JOIN whole_words USING (line_no)
