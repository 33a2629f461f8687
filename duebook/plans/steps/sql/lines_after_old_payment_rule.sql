SELECT *, exclusion IS NULL OR is_ots AS counted FROM {{lines_after_pre_bounce_rule}}
