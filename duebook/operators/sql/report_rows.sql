-- The report of every run.
SELECT run_date, contract_id, coll_cat, risk_cat,
  if(cih_reso = 'CIH', 'UNRESO', cih_reso) AS reso_status,
  reso_rate, opn_dpd, current_dpd, current_pos, opn_pos, emi, installment_date, colend_ratio,
  cih_flag, cih_date, cih_amt, cih_reso, new_opening,
  coalesce(emi_collected, 0) AS emi_collected,
  coalesce(lpp_collected, 0) AS lpp_collected
FROM (SELECT * FROM {{adjusted_book}} UNION ALL BY NAME SELECT * FROM {{bounces_outside_book}})
LEFT JOIN {{collected_totals}} USING (run_date, contract_id)
