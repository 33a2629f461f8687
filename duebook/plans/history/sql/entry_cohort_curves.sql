WITH sightings AS (
  SELECT contract_id, opn_dpd, date_trunc('month', run_date)::DATE AS month,
    min(month) OVER (PARTITION BY contract_id) AS cohort_month,
    max(month) OVER () AS latest_month
  FROM prior_report WHERE contract_id IS NOT NULL
), aged AS (
  SELECT *, date_diff('month', cohort_month, month) AS age,
    unnest(generate_series(0, date_diff('month', cohort_month, latest_month)))::INTEGER
      AS months_on_book
  FROM sightings
)
SELECT cohort_month, months_on_book,
  count(DISTINCT contract_id) AS contracts,
  count(DISTINCT contract_id) FILTER (age = months_on_book) AS present,
  count(DISTINCT contract_id) FILTER (age <= months_on_book AND opn_dpd > 30) AS ever_over_30,
  count(DISTINCT contract_id) FILTER (age <= months_on_book AND opn_dpd > 90) AS ever_over_90,
  ever_over_30 / contracts AS rate_over_30
FROM aged
GROUP BY cohort_month, months_on_book
