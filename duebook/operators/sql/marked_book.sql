-- The noticed book with unresolved loans that hold cash shown as CIH.
SELECT * REPLACE (if(cih_reso = 'UNRESO' AND lower(cih_flag) = 'yes', 'CIH', cih_reso) AS cih_reso)
FROM {{noticed_book}}
