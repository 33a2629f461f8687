SELECT run_date, contract_id, pos_drop,
  coalesce(posted, 0)::DECIMAL(28, 2) AS principal_posted,
  (pos_drop - principal_posted)::DECIMAL(28, 2) AS difference
FROM (
  SELECT run_date, contract_id, max(opn_pos - current_pos)::DECIMAL(28, 2) AS pos_drop
  FROM prior_report WHERE colend_ratio = 'LK' AND contract_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
  SELECT run_date, contract_id, sum(principal_paid) AS posted
  FROM (SELECT DISTINCT * FROM payments)
  WHERE date_trunc('month', posted_at) = date_trunc('month', run_date)
  GROUP BY ALL
) USING (run_date, contract_id)
WHERE difference <> 0
