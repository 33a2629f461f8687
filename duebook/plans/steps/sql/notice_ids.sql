SELECT run_date, contract_id, upper(contract_id) AS matched_id,
  upper(trim(contract_id, ' ')) AS tidy_id
FROM cih_notices
