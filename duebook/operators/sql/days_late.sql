-- Each loan's greatest late days among its counted arrears lines.
SELECT run_date, contract_id, max(total_late_days) AS late_days
FROM par_lines
WHERE ageing_for_par IS DISTINCT FROM ' ' AND contract_id IS NOT NULL
GROUP BY ALL
