SELECT * FROM {{lines_after_old_payment_rule}} WHERE counted
