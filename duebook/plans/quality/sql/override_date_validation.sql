WITH entries (sheet, contract_id, raw_date) AS (
  SELECT sheet, contract_id, override_date FROM manual_overrides
  UNION ALL SELECT 'cih_removal', contract_id, cih_date FROM cih_removals
)
SELECT *, {{sheet_time raw_date}} AS parsed_at,
  CASE
    WHEN coalesce(trim(raw_date, ' '), '') = '' THEN 'blank'
    WHEN parsed_at IS NULL THEN 'unreadable'
    WHEN parsed_at BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-31' THEN 'in_window'
    ELSE 'out_of_window'
  END AS verdict
FROM entries
