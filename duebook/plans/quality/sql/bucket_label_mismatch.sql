SELECT *,
  CASE
    WHEN expected_cat IS NULL THEN 'bad_dpd'
    WHEN {{label_ordinal coll_cat}} IS NULL THEN 'bad_label'
    WHEN coll_cat < expected_cat THEN 'understated'
    ELSE 'overstated'
  END AS problem
FROM (
  SELECT run_date, contract_id, opn_dpd, coll_cat, {{bucket_label opn_dpd}} AS expected_cat
  FROM prior_report
)
WHERE NOT coalesce(coll_cat IN ('H=OTR', expected_cat), false)
