WITH required AS (
  SELECT run_date, unnest(['prior', 'par', 'cih', 'bounce', 'payments', 'ots', 'hybrid']) AS feed
  FROM (SELECT DISTINCT run_date FROM feed_files)
), delivered AS (
  SELECT * FROM feed_files SEMI JOIN required USING (run_date, feed) WHERE octet_length(content) > 0
), runs AS (
  SELECT run_date,
    coalesce(string_agg(feed, ',' ORDER BY feed) FILTER (first_at IS NULL), '') AS missing_feeds,
    if(count(first_at) = 7, max(first_at), NULL) AS ready_at
  FROM required
  LEFT JOIN (SELECT run_date, feed, min(received_at) AS first_at FROM delivered GROUP BY ALL)
    USING (run_date, feed)
  GROUP BY run_date
)
SELECT run_date, count(file_id) AS deliveries, missing_feeds, ready_at,
  count(*) FILTER (received_at > ready_at) AS late_deliveries
FROM runs LEFT JOIN delivered USING (run_date)
GROUP BY ALL
