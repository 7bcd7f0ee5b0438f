-- The number $1 to 10 decimals and then to 2.
CAST(round(CAST($1 AS DECIMAL(38, 10)), 2) AS DOUBLE)
