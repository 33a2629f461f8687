-- The book with its projection and the outcome of the first status rule that matches.
WITH projected AS (
  SELECT book.*,
    coalesce(late_days, 0) AS current_dpd,
    (current_dpd + (last_day(run_date - 1) - (run_date - 1))
      - (day(last_day(run_date)) = 31 AND opn_dpd IN (30, 60, 90, 120, 150, 180))::INTEGER
    )::INTEGER AS new_opening
  FROM {{book}} book LEFT JOIN {{days_late}} USING (run_date, contract_id)
), ruled AS (
  SELECT *,
    {{bucket new_opening}} - {{bucket opn_dpd}} AS bucket_move,
    CASE
      WHEN current_dpd = 0 THEN 1
      WHEN coll_cat IN ('G=180+', 'H=OTR') AND opn_dpd > 180 THEN 2
      WHEN risk_cat = 'A=1-7' AND coll_cat IS DISTINCT FROM 'A=1-30' THEN 3
      WHEN coll_cat = '0=CURRENT' THEN 4
      WHEN bucket_move > 0 THEN 5
      WHEN bucket_move = 0 THEN 6
      ELSE 7
    END AS rule_no
  FROM projected
)
SELECT *,
  CASE
    WHEN rule_no = 1 THEN 'NORM'
    WHEN rule_no = 6 THEN 'STAB'
    WHEN rule_no = 7 OR (rule_no = 2 AND new_opening < 90) THEN 'ROLLBACK'
    ELSE 'FLOW'
  END AS reso_rate,
  CASE WHEN reso_rate = 'FLOW' THEN 'UNRESO' ELSE 'RESO' END AS cih_reso
FROM ruled
