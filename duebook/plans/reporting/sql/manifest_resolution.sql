SELECT drr_for_date, row_no, input_drr, par_report, cih, bounce_file, payment, ots, hybd,
  count(*) OVER (PARTITION BY drr_for_date) - 1 AS ignored_rows,
  coalesce('' NOT IN (input_drr, par_report, cih, bounce_file, payment, ots, hybd), false)
    AS complete,
  (SELECT count(*) FROM prior_report WHERE run_date::VARCHAR = drr_for_date) AS prior_rows
FROM run_manifest
WHERE drr_for_date IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY drr_for_date)
