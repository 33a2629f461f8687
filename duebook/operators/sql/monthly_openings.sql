-- Each contract's greatest opening values per calendar month.
SELECT *, least(7, ceil(greatest(dpd, 0) / 30))::INTEGER AS bucket
FROM (
  SELECT contract_id, date_trunc('month', run_date)::DATE AS month,
    max(opn_dpd) AS dpd, coalesce(max(opn_pos), 0) AS opn_pos
  FROM prior_report
  WHERE contract_id IS NOT NULL AND opn_dpd IS NOT NULL
  GROUP BY ALL
)
