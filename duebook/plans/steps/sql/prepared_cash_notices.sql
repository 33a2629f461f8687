SELECT run_date, upper(contract_id) AS contract_id, cih_flag, run_date AS cih_date,
  {{amount_text cih_amt}} AS cih_amt
FROM cih_notices
