-- The date that the text $1 spells or counts as a spreadsheet serial, or NULL.
CASE
  WHEN NOT regexp_full_match(trim($1, ' '), '\d+(\.\d+)?') THEN {{sheet_time $1}}::DATE
  WHEN {{day_text $1}} BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + {{day_text $1}}
END
