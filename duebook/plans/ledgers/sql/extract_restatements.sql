WITH runs AS (
  SELECT run_date,
    lag(run_date) OVER (PARTITION BY date_trunc('month', run_date) ORDER BY run_date)
      AS previous_run_date
  FROM (SELECT DISTINCT run_date FROM payments)
  QUALIFY previous_run_date IS NOT NULL
), contents AS (
  SELECT run_date AS extract_date, transaction_id, sum({{payment_worth}}) AS amount,
    list_sort(list(row(contract_id, payment_mode, narration, payment_date, receipt_date,
      principal_paid, interest_paid, excess, charges_paid, posted_at))) AS content
  FROM (SELECT DISTINCT * FROM payments WHERE transaction_id IS NOT NULL)
  GROUP BY ALL
)
SELECT run_date, transaction_id, previous_run_date,
  CASE WHEN older.amount IS NULL THEN 'added' WHEN newer.amount IS NULL THEN 'withdrawn'
    ELSE 'changed' END AS change_type,
  older.amount::DECIMAL(28, 2) AS old_amount,
  newer.amount::DECIMAL(28, 2) AS new_amount
FROM (SELECT * FROM runs JOIN contents ON extract_date = previous_run_date) older
FULL JOIN (SELECT * FROM runs JOIN contents ON extract_date = run_date) newer
  USING (run_date, transaction_id, previous_run_date)
WHERE older.content IS DISTINCT FROM newer.content
