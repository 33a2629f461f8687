-- The quality figures of the dated table $1.
SELECT '$1' AS feed, run_date,
  count(*) AS row_count,
  count(*) FILTER (contract_id IS NULL) AS null_ids,
  count(*) FILTER (contract_id = '' OR contract_id <> upper(trim(contract_id, ' '))) AS untidy_ids,
  count(DISTINCT contract_id) AS contracts,
  count(contract_id) FILTER (is_known IS NULL) AS unknown_rows,
  count(*) - count(DISTINCT feed_row) AS surplus_copies
FROM $1 feed_row
LEFT JOIN (SELECT DISTINCT run_date, contract_id, true AS is_known FROM prior_report)
  USING (run_date, contract_id)
GROUP BY ALL
