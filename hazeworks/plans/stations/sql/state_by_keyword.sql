SELECT * FROM ${keyword_states}
