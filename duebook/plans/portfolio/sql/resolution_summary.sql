SELECT *, resolved_pos::DOUBLE / nullif(opn_pos, 0) AS resolution_rate
FROM (
  SELECT run_date,
    CASE grouping(colend_ratio, coll_cat) WHEN 0 THEN 'bucket' WHEN 1 THEN 'pool' ELSE 'total' END
      AS summary_level,
    colend_ratio, coll_cat,
    count(*) AS report_rows,
    count(*) FILTER (lower(cih_reso) = 'reso') AS resolved_rows,
    count(*) FILTER (cih_reso = 'CIH') AS cash_rows,
    coalesce(sum(opn_pos), 0)::DECIMAL(28, 2) AS opn_pos,
    coalesce(sum(opn_pos) FILTER (lower(cih_reso) = 'reso'), 0)::DECIMAL(28, 2) AS resolved_pos,
    coalesce(sum(opn_pos) FILTER (cih_reso = 'CIH'), 0)::DECIMAL(28, 2) AS cash_pos
  FROM {{adjusted_book}}
  GROUP BY run_date, ROLLUP (colend_ratio, coll_cat)
)
