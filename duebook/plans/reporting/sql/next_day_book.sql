WITH today AS (SELECT * FROM prior_report WHERE run_date = DATE '2024-06-24'),
loans AS (
  SELECT * FROM {{daily_report}} WHERE opn_dpd IS NOT NULL
  UNION ALL BY NAME
  SELECT * REPLACE ({{mixed_date cih_date}} AS cih_date) FROM today WHERE NOT {{in_pool}}
)
SELECT DISTINCT contract_id, DATE '2024-06-25' AS run_date, opn_dpd, current_pos, opn_pos, emi,
  installment_date, coll_cat, colend_ratio, risk_cat, cih_flag, cih_date, cih_amt,
  last_bounce AS bounced_date
FROM loans
JOIN (SELECT contract_id, max({{mixed_date bounced_date}}) AS last_bounce FROM today GROUP BY ALL)
  USING (contract_id)
