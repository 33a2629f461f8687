SELECT *, (bounced_date - received_on)::INTEGER AS days_to_bounce FROM {{lines_with_loan_state}}
