WITH runs AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no
  FROM (SELECT DISTINCT run_date FROM prior_report)
), labels AS (
  SELECT contract_id, run_date, run_no, max(coll_cat) AS coll_cat
  FROM prior_report JOIN runs USING (run_date)
  WHERE contract_id IS NOT NULL
  GROUP BY ALL
), versions AS (
  SELECT contract_id, coll_cat, stretch, min(run_date) AS valid_from, max(run_no) AS last_no
  FROM (
    SELECT *,
      run_no - row_number() OVER (PARTITION BY contract_id, coll_cat ORDER BY run_no) AS stretch
    FROM labels
  )
  GROUP BY ALL
)
SELECT contract_id,
  (row_number() OVER (PARTITION BY contract_id ORDER BY valid_from))::INTEGER AS version_no,
  coll_cat, valid_from, runs.run_date AS valid_to
FROM versions LEFT JOIN runs ON run_no = last_no + 1
