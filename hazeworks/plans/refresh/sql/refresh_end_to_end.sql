-- The two extracts are made from the pages and hide the stored tables of the same names.
WITH locations_raw AS (
    SELECT row_number() OVER (ORDER BY fetch_id, page, position) AS line_no,
           * REPLACE (CAST(latitude AS TEXT) AS latitude, CAST(longitude AS TEXT) AS longitude),
           CAST(NULL AS TEXT) AS state
    FROM ${station_records kept_pages} WHERE country_code = 'IN'),
measurements_raw AS (
    SELECT * REPLACE (CAST(value AS TEXT) AS value, CAST(coverage AS TEXT) AS coverage)
    FROM ${reading_extract}),
dimension AS (
    SELECT location_id, ${clean_text locality} AS city, state
    FROM ${enriched_stations} SEMI JOIN ${first_lines} USING (line_no)),
facts AS ${daily_facts}
SELECT * FROM ${city_months facts dimension}
