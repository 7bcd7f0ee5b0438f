-- The text $1 as the integer type $2 if it is a whole number that fits.
CASE WHEN regexp_full_match(${trimmed $1}, '[+-]?[0-9]+') THEN try_cast(${trimmed $1} AS $2)
     WHEN ${numeric $1} % 1 = 0 THEN try_cast(${numeric $1} AS $2) END
