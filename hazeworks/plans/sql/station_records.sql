-- The flat station records of the $1.
SELECT response_id, position, fetch_id, page, fetched_at,
       CAST(record->>'id' AS BIGINT) AS location_id, record->>'name' AS location_name,
       record->>'locality' AS locality, record->>'timezone' AS timezone,
       record->>'$.country.code' AS country_code, record->>'$.country.name' AS country_name,
       CAST(record->>'$.coordinates.latitude' AS DOUBLE) AS latitude,
       CAST(record->>'$.coordinates.longitude' AS DOUBLE) AS longitude,
       CAST(record->>'$.provider.id' AS BIGINT) AS provider_id,
       record->>'$.provider.name' AS provider_name,
       CAST(record->>'isMobile' AS BOOLEAN) AS is_mobile,
       CAST(record->>'isMonitor' AS BOOLEAN) AS is_monitor,
       record->>'$.datetimeFirst.utc' AS datetime_first,
       record->>'$.datetimeLast.utc' AS datetime_last,
       coalesce(list_aggregate(record->>'$.sensors[*].id', 'string_agg', ';'), '') AS sensor_ids,
       coalesce(list_aggregate(list_sort(list_distinct(
           [coalesce(entry->>'name', '') FOR entry IN json_extract(record, '$.sensors[*].parameter')
            IF json_type(entry) = 'OBJECT'])), 'string_agg', ';'), '') AS parameters
FROM ${records $1 location_pages}
