WITH charges AS (
    SELECT payment_id, customer_id, amount, min(settled_at) AS settled_at
    FROM payment_events
    WHERE status = 'Settled' AND amount > 0
      AND payment_id IS NOT NULL AND customer_id IS NOT NULL AND settled_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       lag(payment_id) OVER alike AS previous_payment_id,
       lag(settled_at) OVER alike AS previous_settled_at
FROM charges
WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY settled_at, payment_id)
QUALIFY settled_at <= previous_settled_at + INTERVAL 10 MINUTE
