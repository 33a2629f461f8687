SELECT *, NULL::VARCHAR AS transaction_id FROM hybrid_events
