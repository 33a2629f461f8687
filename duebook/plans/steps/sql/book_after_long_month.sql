SELECT * EXCLUDE (cih_reso, reso_rate) FROM {{resolution_status}}
