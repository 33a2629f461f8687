WITH receipts (feed, contract_id, payment_ref, received_on, posted_at, worth) AS (
  SELECT 'normal', contract_id, transaction_id, {{mixed_date receipt_date}}, posted_at,
    {{payment_worth}}
  FROM payments
  UNION
  SELECT 'hybrid', contract_id, narration, {{mixed_date event_date}}, posted_at, amount
  FROM hybrid_events WHERE lower(event_type) = 'transaction'
)
SELECT *,
  sum(receipts) OVER (PARTITION BY feed ORDER BY delay_days)
    / sum(receipts) OVER (PARTITION BY feed) AS booked_share
FROM (
  SELECT feed, (posted_at::DATE - received_on)::INTEGER AS delay_days, count(*) AS receipts,
    sum(worth)::DECIMAL(28, 2) AS amount
  FROM receipts
  WHERE worth > 0 AND delay_days IS NOT NULL
  GROUP BY ALL
)
