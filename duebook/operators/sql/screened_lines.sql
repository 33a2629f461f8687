-- Every row of both payment feeds, with the reason, if any, why it can never count.
SELECT 'normal' AS feed, run_date, contract_id, transaction_id AS payment_ref, payment_mode,
  {{mixed_date receipt_date}} AS received_on,
  (principal_paid + interest_paid + excess)::DECIMAL(18, 2) AS emi_amount,
  charges_paid AS lpp_amount,
  coalesce(transaction_id IN (SELECT transaction_id FROM ots_normal), false) AS is_ots,
  CASE
    WHEN payment_date IS NULL OR payment_date < date_trunc('month', run_date) THEN 'out_of_month'
    WHEN payment_mode = 'BT TRANSFER CASE' THEN 'balance_transfer'
    WHEN contains(lower(narration), 'ex-gratia interest relief fund') THEN 'relief_credit'
    WHEN contract_id IS NULL THEN 'no_contract'
  END AS screened_out
FROM payments
UNION ALL
SELECT 'hybrid', run_date, contract_id, narration, payment_mode, {{mixed_date event_date}},
  amount, NULL,
  coalesce(narration IN (SELECT narration FROM ots_hybrid), false),
  CASE
    WHEN lower(event_type) IS DISTINCT FROM 'transaction' THEN 'not_transaction'
    WHEN contract_id IS NULL THEN 'no_contract'
  END
FROM hybrid_events
