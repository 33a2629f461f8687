SELECT * FROM par_lines ORDER BY total_late_days DESC NULLS LAST
