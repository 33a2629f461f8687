SELECT *,
  book_rows / sum(book_rows) OVER same_origin AS row_share,
  opn_pos::DOUBLE / nullif(sum(opn_pos) OVER same_origin, 0) AS pos_share
FROM (
  SELECT run_date,
    coalesce({{bucket_label opn_dpd}}, 'unknown') AS from_bucket,
    if(current_dpd = 0, '0=CURRENT', coalesce({{bucket_label new_opening}}, 'unknown'))
      AS to_bucket,
    count(*) AS book_rows,
    coalesce(sum(opn_pos), 0)::DECIMAL(28, 2) AS opn_pos
  FROM {{classified_book}}
  GROUP BY ALL
)
WINDOW same_origin AS (PARTITION BY run_date, from_bucket)
