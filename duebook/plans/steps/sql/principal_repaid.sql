SELECT *, (opn_pos - current_pos)::DECIMAL(19, 2) AS repaid FROM prior_report
