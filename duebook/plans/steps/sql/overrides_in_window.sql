SELECT entries.*, run_date
FROM {{override_times}} entries
JOIN {{run_windows}} ON entered_at BETWEEN window_start AND window_end
