SELECT * REPLACE (nullif(exclusion, 'pre_bounce') AS exclusion) FROM {{lines_after_pre_bounce_rule}}
