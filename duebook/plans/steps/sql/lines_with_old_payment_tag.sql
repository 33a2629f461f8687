SELECT * EXCLUDE (screened_out) FROM {{screened_lines}} WHERE screened_out IS NULL
