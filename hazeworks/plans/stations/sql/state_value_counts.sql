SELECT state, count(*) AS row_count FROM ${enriched_stations}
GROUP BY state
ORDER BY row_count DESC, state
