SELECT * FROM {{book}} FULL JOIN {{bounces_outside_book}} USING (contract_id, run_date)
