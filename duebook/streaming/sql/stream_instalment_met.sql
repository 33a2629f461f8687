SELECT run_date, contract_id, emi, min(posted_at) AS met_at,
  arg_min(paid, posted_at)::DECIMAL(28, 2) AS paid_by_then
FROM (
  SELECT *,
    sum({{instalment_worth}}) OVER (PARTITION BY run_date, contract_id ORDER BY posted_at) AS paid
  FROM payments WHERE date_trunc('month', posted_at) = date_trunc('month', run_date)
)
JOIN (SELECT run_date, contract_id, max(emi) AS emi FROM prior_report WHERE emi > 0 GROUP BY ALL)
  USING (run_date, contract_id)
WHERE paid >= emi
GROUP BY ALL
