SELECT run_date, contract_id, count(*) AS instalments,
  sum(if(age <= 30, amount, 0))::DECIMAL(28, 2) AS amount_1_30,
  sum(if(age BETWEEN 31 AND 60, amount, 0))::DECIMAL(28, 2) AS amount_31_60,
  sum(if(age BETWEEN 61 AND 90, amount, 0))::DECIMAL(28, 2) AS amount_61_90,
  sum(if(age BETWEEN 91 AND 180, amount, 0))::DECIMAL(28, 2) AS amount_91_180,
  sum(if(age > 180, amount, 0))::DECIMAL(28, 2) AS amount_over_180,
  sum(amount)::DECIMAL(28, 2) AS total_overdue,
  min(instalment_due_date) AS oldest_due_date
FROM (
  SELECT DISTINCT *, ageing_of_days AS age, coalesce(installment_amount, 0) AS amount
  FROM par_lines
  WHERE contract_id IS NOT NULL AND ageing_of_days > 0 AND ageing_for_par IS DISTINCT FROM ' '
)
GROUP BY ALL
