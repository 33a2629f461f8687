SELECT * FROM payments WHERE payment_date >= date_trunc('month', run_date)
