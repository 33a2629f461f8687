SELECT * FROM {{report_rows}} WHERE run_date::VARCHAR IN (SELECT drr_for_date FROM run_manifest)
