SELECT * FROM {{table_profile prior_report}}
UNION ALL SELECT * FROM {{table_profile par_lines}}
UNION ALL SELECT * FROM {{table_profile payments}}
UNION ALL SELECT * FROM {{table_profile hybrid_events}}
UNION ALL SELECT * FROM {{table_profile cih_notices}}
UNION ALL SELECT * FROM {{table_profile bounces}}
