-- A record's weekend field as a boolean.
CASE WHEN is_weekend IS NOT NULL THEN coalesce(${numeric is_weekend} <> 0, false) END
