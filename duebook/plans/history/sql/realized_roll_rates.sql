WITH openings AS {{monthly_openings}}
SELECT *, contracts / sum(contracts) OVER (PARTITION BY month_start, from_bucket) AS roll_rate
FROM (
  SELECT earlier.month AS month_start, earlier.bucket AS from_bucket,
    coalesce(later.bucket, -1) AS to_bucket, count(*) AS contracts
  FROM openings earlier
  LEFT JOIN openings later
    ON later.contract_id = earlier.contract_id AND later.month = earlier.month + INTERVAL 1 MONTH
  WHERE earlier.month + INTERVAL 1 MONTH IN (SELECT month FROM openings)
  GROUP BY ALL
)
