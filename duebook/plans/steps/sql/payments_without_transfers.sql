SELECT * FROM payments WHERE payment_mode IS DISTINCT FROM 'BT TRANSFER CASE'
