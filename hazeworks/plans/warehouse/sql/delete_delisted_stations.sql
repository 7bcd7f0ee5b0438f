SELECT location_id, deleted, count(id) AS facts_before,
       count(id) FILTER (NOT deleted) AS facts_after,
       max(measurement_date) FILTER (NOT deleted) AS last_date_after
FROM (SELECT location_id, location_id NOT IN (SELECT location_id FROM ${first_lines}) AS deleted
      FROM locations)
LEFT JOIN measurements USING (location_id)
GROUP BY location_id, deleted
