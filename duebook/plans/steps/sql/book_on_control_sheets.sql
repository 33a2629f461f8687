SELECT run_date, contract_id, coalesce(is_listed, false) AS is_overridden
FROM {{book}}
LEFT JOIN (SELECT DISTINCT run_date, contract_id, true AS is_listed FROM {{overrides_in_window}})
  USING (run_date, contract_id)
