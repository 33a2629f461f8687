SELECT run_date, contract_id, cih_reso, cih_flag, cih_date, cih_amt FROM {{noticed_book}}
