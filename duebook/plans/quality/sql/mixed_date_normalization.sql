WITH raw_values (source_column, raw_value) AS (
  SELECT 'prior_report.cih_date', cih_date FROM prior_report
  UNION ALL SELECT 'prior_report.bounced_date', bounced_date FROM prior_report
  UNION ALL SELECT 'payments.receipt_date', receipt_date FROM payments
  UNION ALL SELECT 'hybrid_events.event_date', event_date FROM hybrid_events
)
SELECT source_column, raw_value,
  CASE
    WHEN regexp_full_match(raw_value, ' *(0+(\.0+)?)? *') THEN 'none'
    WHEN parsed_date IS NULL THEN 'unreadable'
    WHEN contains(raw_value, '/') THEN 'month_first'
    WHEN contains(raw_value, '-') THEN 'iso'
    ELSE 'serial'
  END AS form,
  parsed_date, count(*) AS row_count
FROM (SELECT *, {{mixed_date raw_value}} AS parsed_date FROM raw_values WHERE raw_value IS NOT NULL)
GROUP BY ALL
