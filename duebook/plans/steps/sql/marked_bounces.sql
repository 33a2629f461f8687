SELECT * FROM bounces WHERE lower(drr_status) = 'add in drr'
