SELECT run_date, contract_id, transaction_id,
  CASE WHEN {{payment_worth}} < 0 THEN 'reversal' WHEN contract_id = 'CL0000000098' THEN 'suspense'
    ELSE payment_mode END AS label
FROM payments
