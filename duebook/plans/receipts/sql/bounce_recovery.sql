WITH bounced AS (
  SELECT DISTINCT run_date, contract_id, {{mixed_date bounced_date}} AS bounced_date
  FROM prior_report WHERE contract_id IS NOT NULL
), receipts AS (
  SELECT run_date, contract_id, {{mixed_date receipt_date}} AS day, {{payment_worth}} AS worth
  FROM (SELECT DISTINCT * FROM payments)
  UNION ALL
  SELECT run_date, contract_id, {{mixed_date event_date}}, amount
  FROM (SELECT DISTINCT * FROM hybrid_events WHERE lower(event_type) = 'transaction')
)
SELECT bounced.*, min(day) AS first_receipt_date,
  min(day - bounced_date)::INTEGER AS days_to_recover,
  count(day) AS receipts, coalesce(sum(worth), 0)::DECIMAL(28, 2) AS recovered
FROM bounced
LEFT JOIN receipts ON receipts.run_date = bounced.run_date
  AND receipts.contract_id = bounced.contract_id AND day >= bounced_date AND worth > 0
WHERE date_trunc('month', bounced_date) = date_trunc('month', bounced.run_date)
GROUP BY ALL
