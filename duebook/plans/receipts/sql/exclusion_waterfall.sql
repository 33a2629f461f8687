WITH delivered AS (
  SELECT run_date, 'normal' AS feed, sum({{instalment_worth}}) AS gross,
    sum(if(principal_paid + interest_paid + excess IS NULL, {{instalment_worth}}, 0)) AS lost
  FROM payments GROUP BY ALL
  UNION ALL
  SELECT run_date, 'hybrid', coalesce(sum(amount), 0), 0 FROM hybrid_events GROUP BY run_date
), judged AS (
  SELECT run_date, feed, verdict, coalesce(emi_amount, 0) AS money FROM {{payment_eligibility}}
)
SELECT run_date, feed, gross::DECIMAL(28, 2) AS gross, lost::DECIMAL(28, 2) AS lost_to_nulls,
  (sum(money) - gross + lost)::DECIMAL(28, 2) AS added_by_repeats,
  sum(if(verdict IN (
    'not_transaction', 'out_of_month', 'balance_transfer', 'relief_credit', 'no_contract'
  ), money, 0))::DECIMAL(28, 2) AS filtered,
  sum(if(verdict = 'auto_debit', money, 0))::DECIMAL(28, 2) AS auto_debit,
  sum(if(verdict = 'pre_bounce', money, 0))::DECIMAL(28, 2) AS pre_bounce,
  sum(if(verdict IN ('counted', 'ots_exempt'), money, 0))::DECIMAL(28, 2) AS counted
FROM delivered JOIN judged USING (run_date, feed)
GROUP BY run_date, feed, gross, lost
