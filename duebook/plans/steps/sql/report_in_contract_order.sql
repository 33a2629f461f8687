SELECT * FROM {{daily_report}} ORDER BY contract_id NULLS LAST
