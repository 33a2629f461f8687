SELECT *, (current_dpd + (last_day(run_date - 1) - (run_date - 1)))::INTEGER AS new_opening
FROM {{book_with_current_dpd}}
