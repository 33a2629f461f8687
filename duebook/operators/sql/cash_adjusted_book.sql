-- The marked book with the cash columns of each matching removal.
SELECT book.* REPLACE (
  if(removal.run_date IS NULL, book.cih_flag, removal.cih_flag) AS cih_flag,
  coalesce(removal.entered_at::DATE, book.cih_date) AS cih_date,
  if(removal.run_date IS NULL, book.cih_amt, {{amount_text removal.cih_amt}}) AS cih_amt
)
FROM {{marked_book}} book
LEFT JOIN {{dated_removals}} removal
  ON removal.run_date = book.run_date AND removal.contract_id = book.contract_id
