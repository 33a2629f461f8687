-- A row's payment mode in one spelling.
coalesce(nullif(lower(trim(payment_mode, ' ')), ''), 'unknown')
