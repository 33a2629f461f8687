SELECT run_date, contract_id, coll_cat, opn_dpd, opn_pos FROM prior_report
