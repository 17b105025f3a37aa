WITH firsts AS (
    SELECT id, status, arrived_at, amount
    FROM transaction_events
    QUALIFY row_number() OVER (PARTITION BY id, status ORDER BY arrived_at, amount NULLS LAST) = 1
)
SELECT id,
       pending.arrived_at AS pending_arrived_at,
       settled.arrived_at AS settled_arrived_at,
       pending.amount AS pending_amount,
       settled.amount AS settled_amount,
       (settled.amount - pending.amount)::DECIMAL(38, 2) AS amount_change
FROM firsts AS pending JOIN firsts AS settled USING (id)
WHERE pending.status = 'Pending' AND settled.status = 'Settled'
