WITH RECURSIVE flags AS MATERIALIZED (
  SELECT * FROM (
    SELECT run_date, contract_id, dense_rank() OVER (ORDER BY run_date) AS run_no,
      bool_or(lower(cih_flag) IS NOT DISTINCT FROM 'yes') AS reported
    FROM prior_report GROUP BY run_date, contract_id
  )
  LEFT JOIN (
    SELECT run_date, upper(contract_id) AS contract_id,
      bool_or(lower(cih_flag) IS NOT DISTINCT FROM 'yes') AS noticed
    FROM cih_notices GROUP BY ALL
  ) USING (run_date, contract_id)
  LEFT JOIN (
    SELECT run_date, contract_id, bool_or(lower(cih_flag) IS NOT DISTINCT FROM 'yes') AS removed
    FROM {{dated_removals}} GROUP BY ALL
  ) USING (run_date, contract_id)
  WHERE contract_id IS NOT NULL
), replay (run_no, run_date, contract_id, holds_cash, held_since) AS (
  SELECT run_no, run_date, contract_id, coalesce(removed, noticed, reported),
    if(coalesce(removed, noticed, reported), run_date, NULL)
  FROM flags
  ANTI JOIN (SELECT contract_id, run_no + 1 AS run_no FROM flags) USING (contract_id, run_no)
  UNION ALL
  SELECT flags.run_no, flags.run_date, flags.contract_id, coalesce(removed, noticed, holds_cash),
    if(coalesce(removed, noticed, holds_cash), coalesce(held_since, flags.run_date), NULL)
  FROM replay
  JOIN flags ON flags.contract_id = replay.contract_id AND flags.run_no = replay.run_no + 1
)
SELECT * EXCLUDE (run_no), (run_date - held_since)::INTEGER AS days_held FROM replay
