SELECT *, {{sheet_time override_date}} AS entered_at FROM manual_overrides
