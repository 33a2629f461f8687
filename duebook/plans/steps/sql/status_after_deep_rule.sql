SELECT * EXCLUDE (applies) REPLACE (
  if(applies, if(new_opening < 90, 'RESO', 'UNRESO'), cih_reso) AS cih_reso,
  if(applies, 2, rule_no) AS rule_no
)
FROM (
  SELECT *, coll_cat IN ('G=180+', 'H=OTR') AND opn_dpd > 180 AS applies
  FROM {{status_after_early_risk_rule}}
)
