SELECT * EXCLUDE (body) REPLACE (${utc fetched_at} AS fetched_at)
FROM (SELECT *, 'location_pages' AS source FROM location_pages
      UNION ALL BY NAME SELECT *, 'sensor_pages' AS source FROM sensor_pages
      UNION ALL BY NAME SELECT *, 'measurement_pages' AS source FROM measurement_pages)
