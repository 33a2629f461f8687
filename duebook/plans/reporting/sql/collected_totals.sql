SELECT run_date, contract_id,
  coalesce(sum(emi_amount), 0)::DECIMAL(18, 2) AS emi_collected,
  coalesce(sum(lpp_amount), 0)::DECIMAL(18, 2) AS lpp_collected
FROM {{counted_lines}}
GROUP BY ALL
