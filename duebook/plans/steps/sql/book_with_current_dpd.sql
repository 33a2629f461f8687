SELECT run_date, contract_id, coll_cat, risk_cat, opn_dpd, current_dpd FROM {{classified_book}}
