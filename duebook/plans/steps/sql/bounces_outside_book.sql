SELECT run_date, contract_id
FROM {{marked_bounces}} ANTI JOIN {{book}} USING (run_date, contract_id)
