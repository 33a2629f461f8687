SELECT run_date, contract_id, transaction_id,
  coalesce(principal_paid, 0) AS principal_paid, coalesce(interest_paid, 0) AS interest_paid,
  coalesce(excess, 0) AS excess, coalesce(charges_paid, 0) AS charges_paid
FROM payments
