WITH positive AS (
  SELECT run_date, transaction_id, contract_id, {{tidy_mode}} AS payment_mode,
    {{payment_worth}}::DECIMAL(28, 2) AS amount
  FROM payments WHERE amount > 0
), quartiles AS (
  SELECT run_date, payment_mode,
    list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS q1,
    list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3
  FROM positive GROUP BY run_date, payment_mode
)
SELECT positive.*, (q3 + 3 * (q3 - q1))::DECIMAL(28, 2) AS upper_fence
FROM positive JOIN quartiles USING (run_date, payment_mode)
WHERE amount > upper_fence
