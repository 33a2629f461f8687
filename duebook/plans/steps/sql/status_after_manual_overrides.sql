SELECT run_date, contract_id, cih_reso, reso_rate, reason FROM {{adjusted_book}}
