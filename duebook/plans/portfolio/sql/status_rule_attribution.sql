SELECT run_date, rule_no, cih_reso, count(*) AS book_rows,
  coalesce(sum(opn_pos), 0)::DECIMAL(28, 2) AS opn_pos,
  count(*) FILTER (cih_reso <> if(bucket_move > 0, 'UNRESO', 'RESO')) AS overturned_rows
FROM {{classified_book}}
GROUP BY ALL
