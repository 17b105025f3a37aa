SELECT id, status, created_at, settled_at, customer_id, currency, amount
FROM transaction_events
WHERE status = 'Settled'
