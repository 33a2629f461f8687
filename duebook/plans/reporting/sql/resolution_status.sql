SELECT run_date, contract_id, coll_cat, risk_cat, opn_dpd, current_dpd, new_opening,
  cih_reso, reso_rate
FROM {{classified_book}}
