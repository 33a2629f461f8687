SELECT run_date, contract_id, prior_rows, book_rows,
  coalesce(notices, 0) AS notice_rows,
  coalesce(removals, 0) AS removal_rows,
  book_rows * coalesce(notices, 1) * coalesce(removals, 1) AS report_rows
FROM (
  SELECT run_date, contract_id, count(*) AS prior_rows,
    count(opn_dpd) FILTER ({{in_pool}}) AS book_rows
  FROM prior_report WHERE contract_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
  SELECT run_date, upper(contract_id) AS contract_id, count(*) AS notices
  FROM cih_notices GROUP BY ALL
) USING (run_date, contract_id)
LEFT JOIN (SELECT run_date, contract_id, count(*) AS removals FROM {{dated_removals}} GROUP BY ALL)
  USING (run_date, contract_id)
WHERE prior_rows > 1 OR report_rows > 1
