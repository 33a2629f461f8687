SELECT totals.*, if(is_listed, 'outside_book', 'unknown_contract') AS reason
FROM {{collected_totals}} totals
ANTI JOIN {{book}} USING (run_date, contract_id)
ANTI JOIN {{marked_bounces}} USING (run_date, contract_id)
LEFT JOIN (SELECT DISTINCT run_date, contract_id, true AS is_listed FROM prior_report)
  USING (run_date, contract_id)
