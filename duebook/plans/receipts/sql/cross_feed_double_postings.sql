SELECT run_date, contract_id, transaction_id, amount::DECIMAL(18, 2) AS amount,
  count(DISTINCT event) AS hybrid_rows, min(abs(received_on - event_on))::INTEGER AS days_apart
FROM (
  SELECT *, {{payment_worth}} AS amount, {{mixed_date receipt_date}} AS received_on FROM payments
)
JOIN (SELECT *, {{mixed_date event_date}} AS event_on FROM hybrid_events) event
  USING (run_date, contract_id, amount)
WHERE transaction_id IS NOT NULL AND lower(event_type) = 'transaction' AND amount > 0
  AND abs(received_on - event_on) <= 2
GROUP BY ALL
