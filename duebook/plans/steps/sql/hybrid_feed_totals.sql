SELECT run_date, contract_id, coalesce(sum(emi_amount), 0)::DECIMAL(18, 2) AS emi_collected
FROM {{counted_lines}}
WHERE feed = 'hybrid'
GROUP BY ALL
