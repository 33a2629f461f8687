SELECT run_date, contract_id, reso_rate, cih_reso, cih_flag, cih_date, cih_amt
FROM {{adjusted_book}}
UNION ALL BY NAME
SELECT * FROM {{bounces_outside_book}}
