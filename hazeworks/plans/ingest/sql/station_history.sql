WITH sightings AS (
    SELECT *, row(location_name, locality, latitude, longitude, provider_id) AS tracked,
           row_number() OVER (ORDER BY fetched_at, response_id, position) AS seen
    FROM ${station_records good_replies} WHERE location_id IS NOT NULL),
changes AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY location_id ORDER BY seen)
              AS changed
    FROM sightings),
versions AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY location_id ORDER BY seen) AS version
    FROM changes),
runs AS (
    SELECT location_id, CAST(version AS INTEGER) AS version, location_name, locality, latitude,
           longitude, provider_id, ${utc min(fetched_at)} AS valid_from, count(*) AS sightings
    FROM versions GROUP BY ALL)
SELECT * EXCLUDE (sightings),
       lead(valid_from) OVER (PARTITION BY location_id ORDER BY version) AS valid_to, sightings
FROM runs
