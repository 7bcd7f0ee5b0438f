-- The CSV field $1, unless it marks a missing value.
CASE WHEN $1 NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN $1 END
