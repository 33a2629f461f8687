SELECT 'normal' AS feed, transaction_id AS payment_ref
FROM ots_normal WHERE transaction_id IS NOT NULL
UNION
SELECT 'hybrid', narration
FROM ots_hybrid WHERE narration IS NOT NULL
