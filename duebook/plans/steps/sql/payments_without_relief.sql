SELECT * FROM payments
WHERE narration IS NULL OR narration NOT ILIKE '%ex-gratia interest relief fund%'
