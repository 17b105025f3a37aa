SELECT payment_id, amount, customer_id, settled_at, arrived_at
FROM payment_events
WHERE status = 'Settled'
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id, amount, customer_id ORDER BY arrived_at, settled_at NULLS LAST
)
