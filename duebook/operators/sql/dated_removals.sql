-- Each cash removal, once for every run that it applies to.
SELECT entries.*, run_date
FROM (SELECT *, {{sheet_time cih_date}} AS entered_at FROM cih_removals) entries
JOIN {{run_windows}} ON entered_at BETWEEN window_start AND window_end
