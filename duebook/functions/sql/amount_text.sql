-- The money in the text $1, or NULL.
CASE WHEN regexp_full_match(trim(replace($1, ',', ''), ' '), '[+-]?\d+(\.\d+)?')
  THEN try_cast(replace($1, ',', '') AS DECIMAL(18, 2)) END
