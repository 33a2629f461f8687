SELECT feed, run_date, contract_id,
  if(feed = 'normal', payment_ref, NULL) AS transaction_id,
  received_on, lower(payment_mode) AS payment_mode, {{auto_debit}} AS is_auto_debit,
  emi_amount, lpp_amount
FROM {{screened_lines}}
WHERE screened_out IS DISTINCT FROM 'not_transaction'
