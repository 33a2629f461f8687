SELECT run_date, contract_id, cih_reso, reso_status FROM {{report_rows}}
