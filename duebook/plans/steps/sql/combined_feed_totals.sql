SELECT * FROM {{collected_totals}}
