SELECT contract_id,
  min(run_date) OVER same_id AS first_run_date,
  run_date AS last_run_date,
  count(DISTINCT run_date) OVER same_id AS runs_seen,
  opn_dpd, current_pos,
  max(opn_dpd) OVER same_id AS peak_dpd,
  run_date = (SELECT max(run_date) FROM prior_report) AS active
FROM prior_report
WHERE contract_id IS NOT NULL
WINDOW same_id AS (PARTITION BY contract_id)
QUALIFY row_number() OVER (
  PARTITION BY contract_id
  ORDER BY run_date DESC, opn_dpd DESC NULLS LAST, current_pos DESC NULLS LAST
) = 1
