WITH totals AS {{collected_totals}}
SELECT contract_id,
  CASE WHEN older.run_date IS NULL THEN 'insert' WHEN newer.run_date IS NULL THEN 'delete'
    ELSE 'update' END AS merge_action,
  older.emi_collected AS old_emi, newer.emi_collected AS new_emi,
  older.lpp_collected AS old_lpp, newer.lpp_collected AS new_lpp
FROM (SELECT * FROM totals WHERE run_date = DATE '2024-06-23') older
FULL JOIN (SELECT * FROM totals WHERE run_date = DATE '2024-06-24') newer USING (contract_id)
WHERE old_emi IS DISTINCT FROM new_emi OR old_lpp IS DISTINCT FROM new_lpp
