SELECT run_date, contract_id, cih_amt, {{amount_text cih_amt}} AS amount FROM cih_notices
