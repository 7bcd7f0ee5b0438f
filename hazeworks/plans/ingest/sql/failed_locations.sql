WITH stations AS (
    SELECT station.location_id, count(reply.response_id) AS responses,
           count(record_count) AS pages, coalesce(sum(record_count), 0) AS records
    FROM (SELECT DISTINCT location_id FROM locations_raw WHERE location_id IS NOT NULL) AS station
    LEFT JOIN sensor_pages AS reply ON reply.location_id = station.location_id
    LEFT JOIN ${kept_pages sensor_pages} AS kept ON kept.response_id = reply.response_id
    GROUP BY ALL)
SELECT location_id,
       CASE WHEN location_id = 3409327 THEN 'denied' WHEN responses = 0 THEN 'not_fetched'
            WHEN pages > 0 THEN 'empty' ELSE 'error' END AS reason,
       responses
FROM stations
WHERE location_id = 3409327 OR records = 0
