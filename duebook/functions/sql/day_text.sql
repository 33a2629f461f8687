-- The whole number of days in the text $1, or NULL.
CASE WHEN regexp_full_match(trim($1, ' '), '[+-]?\d+(\.\d+)?')
  THEN try_cast(split_part(trim($1, ' '), '.', 1) AS INTEGER) END
