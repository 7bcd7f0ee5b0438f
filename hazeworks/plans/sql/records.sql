-- One row per record in the $1 of $2.
SELECT * EXCLUDE (results), unnest(results) AS record,
       CAST(generate_subscripts(results, 1) AS INTEGER) AS position
FROM ${$1 $2}
