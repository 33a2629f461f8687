WITH receipts AS (
  SELECT *,
    coalesce(posted_at > lag(posted_at) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
  FROM (
    SELECT DISTINCT contract_id, transaction_id, posted_at, {{payment_worth}} AS worth
    FROM payments WHERE contract_id IS NOT NULL AND posted_at IS NOT NULL
  )
  WINDOW in_order AS (PARTITION BY contract_id ORDER BY posted_at)
)
SELECT contract_id, session_start, max(posted_at) AS session_end, count(*) AS receipts,
  sum(worth)::DECIMAL(28, 2) AS amount
FROM (
  SELECT *,
    max(posted_at) FILTER (opens) OVER (PARTITION BY contract_id ORDER BY posted_at)
      AS session_start
  FROM receipts
)
GROUP BY ALL
