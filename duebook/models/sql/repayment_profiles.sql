-- The features by which loans are segmented.
SELECT contract_id,
  ln(1 + max(emi)) AS log_emi,
  ln(1 + greatest(max(opn_dpd), 0)) AS log_peak_dpd,
  count(DISTINCT run_date) FILTER (opn_dpd > 0) / count(DISTINCT run_date) AS late_share,
  count(DISTINCT bounces.run_date) / count(DISTINCT run_date) AS bounce_share
FROM prior_report LEFT JOIN bounces USING (run_date, contract_id)
WHERE contract_id IS NOT NULL
GROUP BY contract_id
HAVING max(emi) > 0 AND count(opn_dpd) > 0
