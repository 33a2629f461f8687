SELECT * EXCLUDE (is_ots, screened_out) FROM {{screened_lines}}
