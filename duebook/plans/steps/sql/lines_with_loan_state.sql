SELECT * EXCLUDE (exclusion) FROM {{lines_after_pre_bounce_rule}}
