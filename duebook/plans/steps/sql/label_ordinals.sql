SELECT run_date, contract_id, coll_cat, {{label_ordinal coll_cat}} AS ordinal FROM prior_report
