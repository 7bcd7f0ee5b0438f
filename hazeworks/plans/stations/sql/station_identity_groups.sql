WITH RECURSIVE lines AS (
    SELECT location_id, ${sensor_list} AS sensors,
           ${numeric latitude} AS latitude, ${numeric longitude} AS longitude
    FROM locations_raw WHERE location_id IS NOT NULL),
holders AS (SELECT location_id, unnest(sensors) AS sensor_id FROM lines),
linked AS (
    SELECT a.location_id AS one, b.location_id AS other
    FROM holders AS a JOIN holders AS b USING (sensor_id)
    UNION
    SELECT a.location_id, b.location_id FROM lines AS a JOIN lines AS b USING (latitude, longitude)
    WHERE ${on_globe a} AND (a.latitude <> 0 OR a.longitude <> 0)),
reach AS (
    SELECT DISTINCT location_id, location_id AS member FROM lines
    UNION
    SELECT location_id, other FROM reach JOIN linked ON one = member)
SELECT location_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
