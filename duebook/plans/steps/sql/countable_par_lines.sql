SELECT * FROM par_lines WHERE ageing_for_par IS DISTINCT FROM ' '
