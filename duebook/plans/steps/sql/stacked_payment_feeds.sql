SELECT * FROM payments UNION ALL BY NAME SELECT * FROM hybrid_events
