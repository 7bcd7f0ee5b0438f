WITH replies AS (
    SELECT 'location_pages' AS source, reply.fetch_id, record_count, kept.page_limit
    FROM location_pages AS reply LEFT JOIN ${kept_pages location_pages} AS kept USING (response_id)
    UNION ALL
    SELECT 'sensor_pages', reply.fetch_id, record_count, kept.page_limit
    FROM sensor_pages AS reply LEFT JOIN ${kept_pages sensor_pages} AS kept USING (response_id)
    UNION ALL
    SELECT 'measurement_pages', reply.fetch_id, record_count, kept.page_limit
    FROM measurement_pages AS reply
    LEFT JOIN ${kept_pages measurement_pages} AS kept USING (response_id))
SELECT source, fetch_id, count(*) AS responses, count(record_count) AS pages_kept,
       CAST(coalesce(sum(record_count), 0) AS BIGINT) AS records_kept,
       count(*) FILTER (record_count < page_limit) > 0 AS complete,
       CAST(CASE WHEN NOT complete THEN pages_kept + 1 END AS INTEGER) AS next_page
FROM replies
GROUP BY source, fetch_id
