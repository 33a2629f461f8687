SELECT run_date, contract_id, instalment_due_date,
  day(last_day(instalment_due_date)) = 31 AS in_long_month
FROM par_lines
