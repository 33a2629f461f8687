WITH seen AS (
  SELECT spells.*
  FROM {{delinquency_spells}} spells
  JOIN {{monthly_openings}} earlier USING (contract_id)
  WHERE earlier.month = start_month - INTERVAL 1 MONTH AND earlier.dpd <= 0
), months AS (
  SELECT month_no,
    count(*) FILTER (spell_months > month_no OR outcome = 'cured') AS at_risk,
    count(*) FILTER (spell_months = month_no AND outcome = 'cured') AS cured,
    count(*) FILTER (spell_months = month_no AND outcome <> 'cured') AS censored
  FROM (SELECT unnest(generate_series(1, max(spell_months)))::INTEGER AS month_no FROM seen)
  JOIN seen ON spell_months >= month_no
  GROUP BY month_no
)
SELECT *,
  product(if(at_risk = 0, 1, 1 - cured / at_risk)) OVER (ORDER BY month_no) AS still_delinquent
FROM months
