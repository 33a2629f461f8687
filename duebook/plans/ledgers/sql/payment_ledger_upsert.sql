SELECT transaction_id, run_date, min(run_date) OVER same_id AS first_run_date, contract_id,
  payment_mode, payment_date, principal_paid, interest_paid, excess, charges_paid, posted_at
FROM (SELECT DISTINCT * FROM payments WHERE transaction_id IS NOT NULL)
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY run_date = max(run_date) OVER same_id
