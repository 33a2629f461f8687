SELECT rank() OVER (ORDER BY total_late_days DESC NULLS LAST) AS late_rank,
  run_date, contract_id, total_late_days, installment_amount
FROM par_lines
