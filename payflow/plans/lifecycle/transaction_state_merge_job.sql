SELECT id, status, created_at, settled_at, customer_id, currency, amount, arrived_at,
       min(arrived_at) OVER (PARTITION BY id) AS first_arrived_at
FROM transaction_events
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY coalesce(status IN ('Settled', 'Failed'), false) DESC, arrived_at DESC,
             status DESC NULLS LAST, settled_at DESC NULLS LAST, created_at DESC NULLS LAST,
             amount DESC NULLS LAST, customer_id DESC NULLS LAST, currency DESC NULLS LAST
)
