WITH loans AS (
  SELECT run_date, colend_ratio, contract_id, coalesce(max(current_pos), 0) AS exposure
  FROM prior_report WHERE contract_id IS NOT NULL GROUP BY ALL
)
SELECT run_date, colend_ratio, threshold_days,
  count(*) FILTER (late_days > threshold_days) AS late_loans,
  sum(if(late_days > threshold_days, exposure, 0))::DECIMAL(28, 2) AS late_pos,
  sum(exposure)::DECIMAL(28, 2) AS total_pos,
  late_pos::DOUBLE / nullif(total_pos, 0) AS par_ratio
FROM (
  SELECT *, unnest([0, 30, 60, 90, 180]) AS threshold_days
  FROM loans LEFT JOIN {{days_late}} USING (run_date, contract_id)
)
GROUP BY run_date, colend_ratio, threshold_days
