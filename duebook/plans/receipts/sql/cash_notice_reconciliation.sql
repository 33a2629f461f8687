WITH notices AS (
  SELECT DISTINCT run_date, upper(contract_id) AS contract_id, transaction_date, notice_amount
  FROM cih_notices
  WHERE lower(cih_flag) = 'yes' AND contract_id IS NOT NULL AND transaction_date IS NOT NULL
    AND notice_amount IS NOT NULL
), postings AS (
  SELECT run_date, contract_id, posted_at::DATE AS day, {{payment_worth}} AS worth FROM payments
  UNION ALL
  SELECT run_date, contract_id, posted_at::DATE, amount
  FROM hybrid_events WHERE lower(event_type) = 'transaction'
)
SELECT run_date, contract_id, transaction_date, notice_amount,
  CASE WHEN posted_on IS NOT NULL THEN 'posted' WHEN run_date <= transaction_date + 7 THEN 'pending'
    WHEN posting_count > 0 THEN 'other_amount' ELSE 'missing' END AS status,
  posted_on
FROM (
  SELECT notices.*, count(day) AS posting_count,
    min(day) FILTER (worth = notice_amount) AS posted_on
  FROM notices
  LEFT JOIN postings ON postings.run_date = notices.run_date
    AND postings.contract_id = notices.contract_id
    AND day BETWEEN transaction_date AND transaction_date + 7
  GROUP BY ALL
)
