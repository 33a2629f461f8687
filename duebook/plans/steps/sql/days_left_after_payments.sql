SELECT run_date, contract_id, payment_date,
  (last_day(payment_date) - payment_date)::INTEGER AS days_left
FROM payments
