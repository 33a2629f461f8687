SELECT run_date, contract_id, emi,
  coalesce(emi_collected, 0) AS emi_collected, coalesce(lpp_collected, 0) AS lpp_collected
FROM {{book}} LEFT JOIN {{collected_totals}} USING (run_date, contract_id)
