WITH entry AS (SELECT * FROM run_manifest WHERE drr_for_date = '2024-06-24' ORDER BY row_no LIMIT 1)
SELECT 'prior_report' AS table_name, input_drr AS path,
  (SELECT count(*) FROM prior_report WHERE run_date = '2024-06-24') AS row_count FROM entry
UNION ALL SELECT 'par_lines', par_report,
  (SELECT count(*) FROM par_lines WHERE run_date = '2024-06-24') FROM entry
UNION ALL SELECT 'cih_notices', cih,
  (SELECT count(*) FROM cih_notices WHERE run_date = '2024-06-24') FROM entry
UNION ALL SELECT 'bounces', bounce_file,
  (SELECT count(*) FROM bounces WHERE run_date = '2024-06-24') FROM entry
UNION ALL SELECT 'payments', payment,
  (SELECT count(*) FROM payments WHERE run_date = '2024-06-24') FROM entry
UNION ALL SELECT 'hybrid_events', hybd,
  (SELECT count(*) FROM hybrid_events WHERE run_date = '2024-06-24') FROM entry
UNION ALL SELECT 'ots_normal', ots, (SELECT count(*) FROM ots_normal) FROM entry
UNION ALL SELECT 'ots_hybrid', ots, (SELECT count(*) FROM ots_hybrid) FROM entry
