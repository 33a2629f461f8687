-- The prior-report rows that get a status.
SELECT * FROM prior_report WHERE {{in_pool}} AND opn_dpd IS NOT NULL
