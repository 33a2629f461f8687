SELECT run_date, contract_id, window_start, window_end
FROM prior_report JOIN {{run_windows}} USING (run_date)
