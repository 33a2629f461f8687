SELECT contract_id, run_date AS last_run_date, dpd AS current_dpd,
  lead(dpd) OVER newest_first AS previous_dpd,
  max(dpd) OVER (PARTITION BY contract_id) AS peak_dpd
FROM (SELECT *, coalesce(late_days, 0) AS dpd FROM {{days_late}})
WINDOW newest_first AS (PARTITION BY contract_id ORDER BY run_date DESC)
QUALIFY row_number() OVER newest_first = 1
