-- The timestamp that the text $1 spells, or NULL.
CASE
  WHEN regexp_full_match(trim($1, ' '), '0000-.*|.*/0000|.* 24:.*') THEN NULL
  WHEN regexp_full_match(trim($1, ' '), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
    THEN try_cast(trim($1, ' ') AS TIMESTAMP)
  WHEN regexp_full_match(trim($1, ' '), '\d{1,2}/\d{1,2}/\d{4}')
    THEN try_strptime(trim($1, ' '), '%m/%d/%Y')
END
