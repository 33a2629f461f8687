SELECT * EXCLUDE (applies) REPLACE (
  if(applies, if(current_dpd = 0, 'RESO', 'UNRESO'), cih_reso) AS cih_reso,
  if(applies, 3, rule_no) AS rule_no
)
FROM (
  SELECT *, risk_cat = 'A=1-7' AND coll_cat IS DISTINCT FROM 'A=1-30' AS applies
  FROM {{status_after_current_rule}}
)
