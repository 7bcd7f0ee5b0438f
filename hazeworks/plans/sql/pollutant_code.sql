-- The code of a reading's parameter.
nullif(lower(regexp_replace(parameter, '[^A-Za-z0-9]', '', 'g')), '')
