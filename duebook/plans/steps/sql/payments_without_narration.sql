SELECT * EXCLUDE (narration) FROM payments
