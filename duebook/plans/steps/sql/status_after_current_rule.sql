SELECT * REPLACE (
  if(coll_cat = '0=CURRENT', if(current_dpd = 0, 'RESO', 'UNRESO'), cih_reso) AS cih_reso,
  if(coll_cat = '0=CURRENT', 4, rule_no) AS rule_no
)
FROM {{status_after_bucket_rule}}
