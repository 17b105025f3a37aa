WITH deadlines AS (
    SELECT id, customer_id, arrived_at AS pending_since, arrived_at + INTERVAL 1 HOUR AS deadline_at
    FROM transaction_events
    WHERE status = 'Pending' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, customer_id NULLS LAST) = 1
)
SELECT *
FROM deadlines
WHERE deadline_at < (SELECT max(arrived_at) FROM transaction_events)
  AND NOT EXISTS (
      SELECT 1
      FROM transaction_events AS outcome
      WHERE outcome.id = deadlines.id
        AND outcome.status IN ('Settled', 'Failed')
        AND outcome.arrived_at <= deadline_at
  )
