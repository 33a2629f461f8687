SELECT run_date, colend_ratio, {{in_pool}} AS kept,
  NOT {{in_pool}} AND coalesce(
    replace(replace(upper(colend_ratio), ' ', ''), chr(160), '') IN ('LK', '80:20'), false
  ) AS near_miss,
  count(*) AS row_count,
  count(DISTINCT contract_id) AS contracts,
  coalesce(sum(current_pos), 0)::DECIMAL(28, 2) AS current_pos
FROM prior_report
GROUP BY ALL
