WITH runs AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
  FROM (SELECT DISTINCT run_date FROM prior_report)
  QUALIFY previous_run_date IS NOT NULL
), statuses AS (
  SELECT run_date AS status_date, contract_id, max(cih_reso) AS status, max(current_dpd) AS dpd
  FROM {{classified_book}} WHERE contract_id IS NOT NULL GROUP BY ALL
)
SELECT run_date, contract_id, previous_run_date,
  coalesce(older.status, 'ABSENT') AS old_status, coalesce(newer.status, 'ABSENT') AS new_status,
  older.dpd AS old_dpd, newer.dpd AS new_dpd
FROM (SELECT * FROM runs JOIN statuses ON status_date = previous_run_date) older
FULL JOIN (SELECT * FROM runs JOIN statuses ON status_date = run_date) newer
  USING (run_date, contract_id, previous_run_date)
WHERE old_status <> new_status
