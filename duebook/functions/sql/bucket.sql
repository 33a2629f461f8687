-- The bucket number of $1 days past due; NULL for negative or missing days.
CASE WHEN $1 >= 0 THEN least(7, ceil($1 / 30))::INTEGER END
