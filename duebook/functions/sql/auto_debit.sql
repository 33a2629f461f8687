-- Whether a row's payment mode is a post-dated cheque or a bank mandate.
coalesce(lower(payment_mode) = 'pdc' OR lower(payment_mode) LIKE '%nach%', false)
