-- The ISO time $1 in UTC.
${wall_clock $1} - to_minutes(
    CASE WHEN $1[20] = '-' THEN -1 ELSE 1 END
    * coalesce(60 * try_cast($1[21:22] AS BIGINT) + try_cast($1[24:25] AS BIGINT), 0))
