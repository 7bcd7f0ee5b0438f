-- The state $1, unless it is a placeholder.
CASE WHEN lower(${trimmed $1}) NOT IN ('', 'nan', 'none', 'unknown') THEN $1 END
