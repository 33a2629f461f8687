SELECT feed, run_date, contract_id, payment_ref AS ots_key, payment_mode, emi_amount, lpp_amount
FROM {{screened_lines}}
WHERE is_ots
