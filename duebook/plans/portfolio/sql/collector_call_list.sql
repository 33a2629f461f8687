SELECT run_date, coll_cat,
  (row_number() OVER (PARTITION BY run_date, coll_cat ORDER BY current_pos DESC, contract_id)
  )::INTEGER AS call_rank,
  contract_id, current_pos, current_dpd
FROM (
  SELECT run_date, coll_cat, contract_id, current_dpd, max(current_pos) AS current_pos
  FROM {{adjusted_book}}
  WHERE lower(cih_reso) = 'unreso' AND contract_id IS NOT NULL AND current_pos IS NOT NULL
  GROUP BY ALL
)
QUALIFY call_rank <= 100
