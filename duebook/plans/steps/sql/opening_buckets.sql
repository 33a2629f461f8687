SELECT run_date, contract_id, opn_dpd, {{bucket_label opn_dpd}} AS bucket FROM prior_report
