-- Each run with the span within which manual entries apply to it.
SELECT DISTINCT run_date,
  date_trunc('month', run_date)::TIMESTAMP AS window_start,
  last_day(run_date + 1)::TIMESTAMP AS window_end
FROM prior_report
