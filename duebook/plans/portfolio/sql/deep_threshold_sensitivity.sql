SELECT run_date, cutoff_days, count(*) AS deep_rows,
  count(*) FILTER (current_dpd = 0 OR new_opening < cutoff_days) AS resolved_rows,
  coalesce(sum(opn_pos) FILTER (current_dpd = 0 OR new_opening < cutoff_days), 0)::DECIMAL(28, 2)
    AS resolved_pos,
  resolved_rows - count(*) FILTER (cih_reso = 'RESO') AS extra_rows
FROM (
  SELECT *, unnest([30, 60, 90, 120, 150, 180]) AS cutoff_days
  FROM {{classified_book}}
  WHERE coll_cat IN ('G=180+', 'H=OTR') AND opn_dpd > 180
)
GROUP BY run_date, cutoff_days
