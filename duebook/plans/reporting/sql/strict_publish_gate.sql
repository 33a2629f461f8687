SELECT *,
  if(in_manifest AND missing_dpd_rows = 0, 'published', 'refused') AS decision,
  if(decision = 'published', book_rows, 0) AS published_rows
FROM (
  SELECT run_date,
    count(*) FILTER ({{in_pool}}) AS book_rows,
    count(*) FILTER ({{in_pool}} AND opn_dpd IS NULL) AS missing_dpd_rows,
    coalesce(run_date::VARCHAR IN (SELECT drr_for_date FROM run_manifest), false) AS in_manifest
  FROM prior_report
  GROUP BY run_date
)
