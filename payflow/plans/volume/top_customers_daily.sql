WITH customer_days AS (
    SELECT (settled_at AT TIME ZONE 'UTC')::DATE AS settle_date,
           customer_id,
           coalesce(sum(amount), 0) AS total_amount,
           count(*) AS payment_count
    FROM payment_events
    WHERE status = 'Settled' AND settled_at IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT settle_date,
       row_number() OVER (PARTITION BY settle_date ORDER BY total_amount DESC, customer_id)::INT
           AS day_rank,
       customer_id, total_amount, payment_count,
       sum(total_amount) OVER (PARTITION BY settle_date) AS day_amount
FROM customer_days
QUALIFY day_rank <= 10
