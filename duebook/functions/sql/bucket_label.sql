-- The bucket label of $1 days past due; NULL for negative or missing days.
CASE
  WHEN $1 > 180 THEN 'G=180+' WHEN $1 > 150 THEN 'F=151-180' WHEN $1 > 120 THEN 'E=121-150'
  WHEN $1 > 90 THEN 'D=91-120' WHEN $1 > 60 THEN 'C=61-90' WHEN $1 > 30 THEN 'B=31-60'
  WHEN $1 > 0 THEN 'A=1-30' WHEN $1 = 0 THEN '0=CURRENT'
END
