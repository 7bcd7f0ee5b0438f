-- The all-digit pieces of sensor_ids as numbers.
list_filter(
    [try_cast(${trimmed piece} AS BIGINT) FOR piece IN string_split(sensor_ids, ';')
     IF regexp_full_match(${trimmed piece}, '[0-9]+')],
    lambda id: id IS NOT NULL)
