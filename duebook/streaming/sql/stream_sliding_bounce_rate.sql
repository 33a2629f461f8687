SELECT window_start, count(*) AS debits, count(*) FILTER (is_bounce) AS bounced,
  coalesce(sum(amount) FILTER (is_bounce), 0)::DECIMAL(28, 2) AS bounced_amount,
  bounced / debits AS bounce_rate
FROM (
  SELECT amount, lower(event_type) = 'bounce' AS is_bounce,
    posted_at::DATE - unnest(generate_series(0, 6))::INTEGER AS window_start
  FROM (SELECT DISTINCT * EXCLUDE (run_date) FROM hybrid_events)
  WHERE posted_at IS NOT NULL AND {{auto_debit}} AND lower(event_type) IN ('transaction', 'bounce')
)
GROUP BY window_start
