WITH loans AS (
  SELECT run_date, contract_id, max(emi) AS emi, max(coll_cat) AS coll_cat
  FROM prior_report WHERE {{in_pool}} AND contract_id IS NOT NULL AND emi > 0 GROUP BY ALL
)
SELECT run_date, coll_cat, count(*) AS loans, count(*) FILTER (paid >= emi) AS paid_in_full,
  sum(emi)::DECIMAL(28, 2) AS emi_due,
  sum(paid)::DECIMAL(28, 2) AS emi_collected,
  sum(greatest(0, least(paid, emi)))::DECIMAL(28, 2) AS capped_collected,
  capped_collected::DOUBLE / emi_due AS efficiency
FROM (
  SELECT loans.*, coalesce(emi_collected, 0) AS paid
  FROM loans LEFT JOIN {{collected_totals}} USING (run_date, contract_id)
)
GROUP BY run_date, coll_cat
