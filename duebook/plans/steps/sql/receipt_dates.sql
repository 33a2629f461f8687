SELECT run_date, contract_id, receipt_date, {{mixed_date receipt_date}} AS received_on FROM payments
