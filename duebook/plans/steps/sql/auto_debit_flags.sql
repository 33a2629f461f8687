SELECT run_date, contract_id, payment_mode, {{auto_debit}} AS is_auto_debit FROM payments
