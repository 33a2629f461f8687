SELECT feed, run_date, contract_id, payment_ref, emi_amount, lpp_amount,
  coalesce(screened_out, if(is_ots AND exclusion IS NOT NULL, 'ots_exempt', exclusion), 'counted')
    AS verdict
FROM {{judged_lines}}
