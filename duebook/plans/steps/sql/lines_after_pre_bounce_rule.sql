SELECT * EXCLUDE (screened_out) FROM {{judged_lines}} WHERE screened_out IS NULL
