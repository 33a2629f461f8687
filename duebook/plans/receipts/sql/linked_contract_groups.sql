WITH RECURSIVE lines AS (
  SELECT DISTINCT run_date, transaction_id, contract_id
  FROM payments WHERE contract_id <> 'CL0000000098'
), links AS (
  SELECT DISTINCT one.contract_id, other.contract_id AS linked_id
  FROM lines one JOIN lines other USING (run_date, transaction_id)
  WHERE one.contract_id <> other.contract_id
), reachable (contract_id, reached_id) AS (
  SELECT contract_id, contract_id FROM links
  UNION
  SELECT reachable.contract_id, linked_id
  FROM reachable JOIN links ON links.contract_id = reached_id
)
SELECT contract_id, group_id, count(*) OVER same_group AS group_size,
  coalesce(sum(exposure) OVER same_group, 0)::DECIMAL(28, 2) AS group_pos
FROM (SELECT contract_id, min(reached_id) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN (
  SELECT contract_id, max(current_pos) AS exposure
  FROM prior_report WHERE run_date = (SELECT max(run_date) FROM prior_report) GROUP BY ALL
) USING (contract_id)
WINDOW same_group AS (PARTITION BY group_id)
