-- Whether a prior-report row belongs to a reported funding pool.
coalesce(colend_ratio IN ('LK', '80:20' || chr(160)), false)
