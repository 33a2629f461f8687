SELECT date_trunc('hour', posted_at) AS hour_start, mode AS payment_mode, count(*) AS receipts,
  sum(worth)::DECIMAL(28, 2) AS amount, count(*) FILTER (worth < 0) AS reversals
FROM (
  SELECT DISTINCT transaction_id, posted_at, {{tidy_mode}} AS mode, {{payment_worth}} AS worth
  FROM payments WHERE posted_at IS NOT NULL
)
GROUP BY ALL
