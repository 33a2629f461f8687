WITH parked AS MATERIALIZED (
  SELECT *, row_number() OVER () AS line FROM payments WHERE contract_id = 'CL0000000098'
), mentioned AS (
  SELECT DISTINCT line, run_date, upper(word) AS contract_id
  FROM (SELECT *, unnest(regexp_extract_all(narration, '[A-Za-z0-9]+')) AS word FROM parked)
  WHERE regexp_full_match(upper(word), 'CL\d{10}') AND upper(word) <> 'CL0000000098'
), hints AS (
  SELECT line, count(*) AS ids, count(known_id) AS known_ids, min(known_id) AS known_id
  FROM mentioned
  LEFT JOIN (SELECT DISTINCT run_date, contract_id, contract_id AS known_id FROM prior_report)
    USING (run_date, contract_id)
  GROUP BY line
)
SELECT run_date, transaction_id, {{payment_worth}}::DECIMAL(28, 2) AS amount,
  coalesce(ids, 0)::INTEGER AS mentions,
  CASE WHEN ids IS NULL THEN 'no_hint' WHEN known_ids = 0 THEN 'unknown'
    WHEN known_ids = 1 THEN 'matched' ELSE 'ambiguous' END AS verdict,
  if(known_ids = 1, known_id, NULL) AS proposed_contract_id
FROM parked LEFT JOIN hints USING (line)
