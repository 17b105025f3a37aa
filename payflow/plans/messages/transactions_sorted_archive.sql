SELECT row_number() OVER (
           ORDER BY created_at NULLS LAST, id NULLS LAST, status IS DISTINCT FROM 'Pending',
                    arrived_at, status NULLS LAST, settled_at NULLS LAST, customer_id NULLS LAST,
                    currency NULLS LAST, amount NULLS LAST
       ) AS replay_position,
       id, status, created_at, settled_at, customer_id, currency, amount, arrived_at
FROM transaction_events
