SELECT run_date, contract_id,
  if(unreso_entries > 0, 'unreso', 'reso') AS cih_reso,
  'manual ' || cih_reso AS reason,
  reso_entries, unreso_entries,
  reso_entries > 0 AND unreso_entries > 0 AS on_both_sheets
FROM (
  SELECT run_date, contract_id,
    count(*) FILTER (sheet = 'manual_reso') AS reso_entries,
    count(*) FILTER (sheet = 'manual_unreso') AS unreso_entries
  FROM {{overrides_in_window}} SEMI JOIN {{book}} USING (run_date, contract_id)
  GROUP BY ALL
)
WHERE reso_entries + unreso_entries > 0
