SELECT run_date, contract_id, total_late_days, installment_amount, instalment_due_date,
  ageing_of_days, ageing_for_par
FROM par_lines
WHERE contract_id IS NOT NULL AND ageing_for_par IS DISTINCT FROM ' '
QUALIFY row_number() OVER (
  PARTITION BY run_date, contract_id
  ORDER BY total_late_days DESC NULLS LAST, installment_amount DESC NULLS LAST,
    instalment_due_date DESC NULLS LAST, ageing_of_days DESC NULLS LAST,
    ageing_for_par DESC NULLS LAST
) = 1
