-- The state of the place nearest to each line of $1, shared within a spot.
WITH lines AS (
    SELECT *, min(line_no) OVER (PARTITION BY round(latitude, 5), round(longitude, 5)) AS first_line
    FROM (SELECT line_no, ${numeric latitude} AS latitude, ${numeric longitude} AS longitude
          FROM $1) AS line
    WHERE ${on_globe line}),
nearest AS (
    SELECT line_no AS first_line, place_state FROM lines, ${places} AS place
    WHERE ${distance_km lines place} <= 50
    QUALIFY row_number() OVER (
        PARTITION BY line_no ORDER BY round(${distance_km lines place}, 6), place_id) = 1)
SELECT line_no, place_state FROM lines LEFT JOIN nearest USING (first_line)
