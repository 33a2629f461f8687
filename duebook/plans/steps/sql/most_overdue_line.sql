SELECT * FROM par_lines
WHERE total_late_days IS NOT DISTINCT FROM (SELECT max(total_late_days) FROM par_lines)
ORDER BY ALL NULLS FIRST
LIMIT 1
