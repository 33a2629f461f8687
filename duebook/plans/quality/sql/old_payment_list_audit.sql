WITH lines AS {{screened_lines}},
listed (feed, payment_ref) AS (
  SELECT 'normal', transaction_id FROM ots_normal
  UNION ALL SELECT 'hybrid', narration FROM ots_hybrid
), counted AS (
  SELECT entry.*,
    count(*) FILTER (lines.payment_ref = entry.payment_ref) AS payment_rows,
    count(DISTINCT contract_id) FILTER (lines.payment_ref = entry.payment_ref) AS contracts,
    count(lines.payment_ref) AS near_rows
  FROM (SELECT *, count(*) AS entries FROM listed WHERE payment_ref IS NOT NULL GROUP BY ALL) entry
  LEFT JOIN lines ON lines.feed = entry.feed
    AND upper(trim(lines.payment_ref, ' ')) = upper(trim(entry.payment_ref, ' '))
  GROUP BY ALL
)
SELECT * EXCLUDE (near_rows),
  CASE WHEN contracts > 1 THEN 'shared' WHEN payment_rows > 0 THEN 'exact'
    WHEN near_rows > 0 THEN 'case_or_space' ELSE 'unused' END AS verdict
FROM counted
