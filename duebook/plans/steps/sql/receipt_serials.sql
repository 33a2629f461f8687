SELECT run_date, contract_id, receipt_date, {{day_text receipt_date}} AS serial_day FROM payments
