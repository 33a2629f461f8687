SELECT notice.transaction_id, transaction_date,
  min(posted_at) AS confirmed_at, count(posted_at) > 0 AS confirmed
FROM cih_notices notice
LEFT JOIN payments ON payments.transaction_id = notice.transaction_id
  AND posted_at::DATE BETWEEN transaction_date AND transaction_date + 7
WHERE lower(cih_flag) = 'yes' AND notice.transaction_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
