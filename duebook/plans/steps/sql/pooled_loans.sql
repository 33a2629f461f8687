SELECT * FROM prior_report WHERE {{in_pool}}
