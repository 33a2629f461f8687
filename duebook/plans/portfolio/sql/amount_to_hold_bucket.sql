WITH loans AS (
  SELECT run_date, contract_id, opn_dpd, (30 * ceil(opn_dpd / 30))::INTEGER AS limit_days,
    new_opening - current_dpd AS remaining_days
  FROM {{classified_book}}
  QUALIFY row_number() OVER (PARTITION BY run_date, contract_id ORDER BY opn_dpd DESC) = 1
)
SELECT run_date, contract_id, limit_days, count(*) AS instalments,
  coalesce(sum(installment_amount), 0)::DECIMAL(28, 2) AS amount_needed
FROM loans JOIN (SELECT DISTINCT * FROM par_lines) USING (run_date, contract_id)
WHERE opn_dpd BETWEEN 0 AND 180 AND total_late_days > 0 AND ageing_for_par IS DISTINCT FROM ' '
  AND total_late_days + remaining_days > limit_days
GROUP BY ALL
