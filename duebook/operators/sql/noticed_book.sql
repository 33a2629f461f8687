-- The classified book with the cash columns of each matching notice.
SELECT book.* REPLACE (
  if(notice.run_date IS NULL, book.cih_flag, notice.cih_flag) AS cih_flag,
  coalesce(notice.run_date, {{mixed_date book.cih_date}}) AS cih_date,
  if(notice.run_date IS NULL, book.cih_amt, {{amount_text notice.cih_amt}}) AS cih_amt
)
FROM {{classified_book}} book
LEFT JOIN cih_notices notice
  ON notice.run_date = book.run_date AND upper(notice.contract_id) = book.contract_id
