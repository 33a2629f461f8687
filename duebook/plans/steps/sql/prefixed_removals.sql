SELECT contract_id AS removal_contract_id, date_of_request AS removal_requested_on,
  cih_flag AS removal_cih_flag, cih_amt AS removal_cih_amt, cih_date AS removal_cih_date,
  not_to_take AS removal_not_to_take, manual_cih_reso AS removal_manual_cih_reso
FROM cih_removals
