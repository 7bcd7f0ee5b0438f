-- The pages of $1 that have only full pages before them, and none missing.
WITH firsts AS (
    SELECT * FROM ${good_replies $1}
    QUALIFY response_id = min(response_id) OVER (PARTITION BY fetch_id, page))
SELECT * FROM firsts
WHERE page - 1 = (
    SELECT count(*) FROM firsts AS earlier
    WHERE earlier.fetch_id = firsts.fetch_id AND earlier.page BETWEEN 1 AND firsts.page - 1
      AND earlier.record_count >= earlier.page_limit)
