-- The book after cash notices, removals and manual overrides.
WITH listed AS (SELECT DISTINCT run_date, contract_id, sheet FROM {{overrides_in_window}})
SELECT book.* REPLACE (coalesce(unresolved.status, resolved.status, cih_reso) AS cih_reso),
  'manual ' || coalesce(unresolved.status, resolved.status) AS reason
FROM {{cash_adjusted_book}} book
LEFT JOIN (SELECT *, 'reso' AS status FROM listed WHERE sheet = 'manual_reso') resolved
  USING (run_date, contract_id)
LEFT JOIN (SELECT *, 'unreso' AS status FROM listed WHERE sheet = 'manual_unreso') unresolved
  USING (run_date, contract_id)
