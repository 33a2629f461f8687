SELECT DISTINCT * EXCLUDE (run_date) FROM payments
