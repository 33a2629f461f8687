SELECT * REPLACE (
  if(current_dpd = 0, 'RESO', cih_reso) AS cih_reso,
  if(current_dpd = 0, 1, rule_no) AS rule_no,
  if(current_dpd = 0, 'NORM', reso_rate) AS reso_rate
)
FROM {{status_with_roll_class}}
