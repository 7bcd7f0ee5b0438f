SELECT sensor_id, count(location_id) AS listings, count(DISTINCT location_id) AS stations,
       min(location_id) AS first_location_id, count(landed_at) AS raw_rows,
       CASE WHEN listings = 0 THEN 'unlisted' WHEN stations > 1 THEN 'shared'
            WHEN listings > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (SELECT sensor_id, location_id FROM ${listings}
      UNION ALL BY NAME SELECT sensor_id, landed_at FROM measurements_raw)
GROUP BY sensor_id
