SELECT run_date, contract_id, run_date - 1 AS as_of, year(as_of)::INTEGER AS as_of_year,
  month(as_of)::INTEGER AS as_of_month, day(as_of)::INTEGER AS as_of_day
FROM par_lines
