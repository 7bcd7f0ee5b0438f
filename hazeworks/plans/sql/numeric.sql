-- The text $1 as a number if it is a finite decimal.
CASE WHEN regexp_full_match(${trimmed $1}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(${trimmed $1} AS DOUBLE))
     THEN try_cast(${trimmed $1} AS DOUBLE) END
