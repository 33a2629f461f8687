WITH RECURSIVE openings AS {{monthly_openings}},
states AS (SELECT unnest(generate_series(-1, 7))::INTEGER AS bucket),
observed AS (
  SELECT from_bucket, to_bucket,
    sum(contracts) / sum(sum(contracts)) OVER (PARTITION BY from_bucket) AS chance
  FROM {{realized_roll_rates}}
  GROUP BY from_bucket, to_bucket
), chances AS (
  SELECT * FROM observed
  UNION ALL
  SELECT bucket, bucket, if(bucket IN (SELECT from_bucket FROM observed), 0, 1) FROM states
), forecast (months_ahead, bucket, expected_contracts, expected_pos) AS (
  SELECT 0, bucket, count(contract_id)::DOUBLE, coalesce(sum(opn_pos), 0)::DOUBLE
  FROM states
  LEFT JOIN (SELECT * FROM openings WHERE month = (SELECT max(month) FROM openings)) USING (bucket)
  GROUP BY bucket
  UNION ALL
  SELECT months_ahead + 1, to_bucket, sum(expected_contracts * chance), sum(expected_pos * chance)
  FROM forecast JOIN chances ON from_bucket = bucket
  WHERE months_ahead < 12
  GROUP BY ALL
)
SELECT * FROM forecast
