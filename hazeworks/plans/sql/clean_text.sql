-- The text $1 trimmed, or 'Unknown' for null.
coalesce(${trimmed $1}, 'Unknown')
