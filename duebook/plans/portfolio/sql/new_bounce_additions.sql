SELECT added.*,
  CASE
    WHEN bool_or(listed.run_date = added.run_date) THEN 'outside_book'
    WHEN bool_or(listed.run_date < added.run_date) THEN 'seen_before'
    ELSE 'new'
  END AS origin
FROM (
  SELECT run_date, contract_id, count(*) AS added_rows
  FROM {{bounces_outside_book}} WHERE contract_id IS NOT NULL GROUP BY ALL
) added
LEFT JOIN prior_report listed USING (contract_id)
GROUP BY ALL
