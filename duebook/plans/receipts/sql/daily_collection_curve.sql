WITH money AS (
  SELECT run_date, 'normal' AS feed, payment_date AS calendar_day, {{payment_worth}} AS worth
  FROM payments
  UNION ALL
  SELECT run_date, 'hybrid', {{mixed_date event_date}}, coalesce(amount, 0)
  FROM hybrid_events WHERE lower(event_type) = 'transaction'
), days AS (
  SELECT run_date, feed, run_date - unnest(generate_series(1, day(run_date - 1)))::INTEGER
    AS calendar_day
  FROM (SELECT DISTINCT run_date, feed FROM money)
)
SELECT *,
  (sum(amount) OVER by_day)::DECIMAL(28, 2) AS month_to_date,
  (sum(amount) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(28, 2) AS last_7_days
FROM (
  SELECT days.*, count(worth) AS receipts, coalesce(sum(worth), 0)::DECIMAL(28, 2) AS amount
  FROM days LEFT JOIN money USING (run_date, feed, calendar_day)
  GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY run_date, feed ORDER BY calendar_day)
