SELECT location_id, location_name, locality AS city, state, country_name AS country, latitude,
       longitude
FROM ${stations}
