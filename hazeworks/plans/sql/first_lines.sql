-- The first line of each station in the extract.
SELECT * FROM locations_raw
WHERE location_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY location_id)
