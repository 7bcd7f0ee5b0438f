-- The parsed readings that have a value and the time $1.
SELECT * FROM ${parsed_readings} WHERE value IS NOT NULL AND $1 IS NOT NULL
