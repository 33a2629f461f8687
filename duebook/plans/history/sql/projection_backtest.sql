WITH cases AS (
  SELECT run_date, contract_id, bool_or(cih_reso = 'UNRESO') AS flagged,
    greatest(max(opn_dpd), 0) AS opening_dpd,
    (date_trunc('month', run_date) + INTERVAL 1 MONTH)::DATE AS month
  FROM {{classified_book}}
  GROUP BY ALL
)
SELECT run_date,
  count(*) FILTER (flagged AND worsened) AS hits,
  count(*) FILTER (flagged AND NOT worsened) AS false_alarms,
  count(*) FILTER (NOT flagged AND worsened) AS misses,
  count(*) FILTER (NOT flagged AND NOT worsened) AS quiet,
  hits / nullif(hits + false_alarms, 0) AS precision_rate,
  hits / nullif(hits + misses, 0) AS recall_rate
FROM (
  SELECT *, bucket > {{bucket opening_dpd}} AS worsened
  FROM cases JOIN {{monthly_openings}} USING (contract_id, month)
)
GROUP BY run_date
