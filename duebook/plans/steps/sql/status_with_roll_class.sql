SELECT *,
  CASE sign({{bucket new_opening}} - {{bucket opn_dpd}})
    WHEN 1 THEN 'FLOW' WHEN 0 THEN 'STAB' ELSE 'ROLLBACK' END AS reso_rate
FROM {{status_after_deep_rule}}
