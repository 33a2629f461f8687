-- Every pairing of a payment with a prior-report row, with the loan's exclusion if one applies.
SELECT *,
  CASE
    WHEN coll_cat IN ('G=180+', 'H=OTR') AND cih_date IS NULL AND {{auto_debit}} THEN 'auto_debit'
    WHEN coll_cat = '0=CURRENT' AND bounced_date > received_on THEN 'pre_bounce'
  END AS exclusion
FROM {{screened_lines}}
LEFT JOIN (
  SELECT run_date, contract_id, coll_cat,
    {{mixed_date cih_date}} AS cih_date, {{mixed_date bounced_date}} AS bounced_date
  FROM prior_report
) USING (run_date, contract_id)
