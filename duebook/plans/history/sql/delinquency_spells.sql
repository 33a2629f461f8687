WITH openings AS {{monthly_openings}},
spells AS (
  SELECT contract_id, min(month) AS start_month, max(month) AS end_month,
    count(*)::INTEGER AS spell_months, max(dpd) AS peak_dpd
  FROM (
    SELECT *,
      year(month) * 12 + month(month) - row_number() OVER (PARTITION BY contract_id ORDER BY month)
        AS stretch
    FROM openings WHERE dpd > 0
  )
  GROUP BY contract_id, stretch
)
SELECT spells.*,
  CASE WHEN later.dpd <= 0 THEN 'cured'
    WHEN end_month = (SELECT max(month) FROM openings) THEN 'open' ELSE 'left' END AS outcome
FROM spells
LEFT JOIN openings later
  ON later.contract_id = spells.contract_id AND later.month = end_month + INTERVAL 1 MONTH
