-- The successful, well-formed replies of $1 with their results.
SELECT * EXCLUDE (body, reply), json_extract(reply, '$.results[*]') AS results,
       len(results) AS record_count
FROM (SELECT *, ${json_object body} AS reply FROM $1 WHERE status = 200)
WHERE reply IS NOT NULL
