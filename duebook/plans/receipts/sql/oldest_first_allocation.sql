WITH periods AS (
  SELECT par.run_date, min(extracts.run_date) AS next_date
  FROM (SELECT DISTINCT run_date FROM par_lines) par
  JOIN (SELECT DISTINCT run_date FROM payments) extracts ON extracts.run_date > par.run_date
  GROUP BY ALL
), debts AS (
  SELECT run_date, contract_id, instalment_due_date, max(installment_amount) AS owed,
    sum(owed) OVER (PARTITION BY run_date, contract_id ORDER BY instalment_due_date) AS owed_so_far
  FROM par_lines SEMI JOIN periods USING (run_date)
  WHERE contract_id IS NOT NULL AND instalment_due_date IS NOT NULL
    AND total_late_days > 0 AND installment_amount > 0
  GROUP BY run_date, contract_id, instalment_due_date
), receipts AS (
  SELECT periods.run_date, contract_id, payment_date,
    sum({{instalment_worth}})
      OVER (PARTITION BY periods.run_date, contract_id ORDER BY payment_date) AS paid_so_far
  FROM periods JOIN (SELECT DISTINCT * FROM payments) paid ON paid.run_date = next_date
  WHERE payment_date >= periods.run_date AND payment_date < next_date AND {{instalment_worth}} > 0
)
SELECT run_date, contract_id, instalment_due_date, owed,
  greatest(0, least(owed, coalesce(max(paid_so_far), 0) - owed_so_far + owed))::DECIMAL(18, 2)
    AS allocated,
  min(payment_date) FILTER (paid_so_far >= owed_so_far) AS cleared_on
FROM debts LEFT JOIN receipts USING (run_date, contract_id)
GROUP BY run_date, contract_id, instalment_due_date, owed, owed_so_far
