WITH nearest AS (
    SELECT location_id, place_id, ${distance_km locations place} AS distance_km, place_state
    FROM locations, ${places} AS place
    WHERE ${on_globe locations} AND distance_km <= 50
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY round(distance_km, 6), place_id) = 1)
SELECT location_id, place_id, distance_km, coalesce(place_state, 'Unknown') AS place_state,
       nullif(state, 'Unknown') = nullif(nearest.place_state, 'Unknown') AS agrees
FROM locations LEFT JOIN nearest USING (location_id)
