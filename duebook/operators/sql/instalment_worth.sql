-- The money on a payments row other than charges.
coalesce(principal_paid, 0) + coalesce(interest_paid, 0) + coalesce(excess, 0)
