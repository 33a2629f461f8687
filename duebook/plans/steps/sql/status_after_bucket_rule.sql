SELECT *,
  if({{bucket new_opening}} > {{bucket opn_dpd}}, 'UNRESO', 'RESO') AS cih_reso,
  CASE sign({{bucket new_opening}} - {{bucket opn_dpd}}) WHEN 1 THEN 5 WHEN 0 THEN 6 ELSE 7 END
    AS rule_no
FROM {{book_after_long_month}}
