SELECT row_number() OVER (ORDER BY contract_id NULLS LAST) AS line_no,
  contract_id, emi_collected, lpp_collected
FROM {{daily_report}}
