-- All the money on a payments row.
{{instalment_worth}} + coalesce(charges_paid, 0)
