WITH days AS (
    SELECT customer_id,
           currency,
           (settled_at AT TIME ZONE 'UTC')::DATE AS settle_date,
           count(*) AS transaction_count,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS charged_amount,
           coalesce(sum(-amount) FILTER (amount < 0), 0) AS refunded_amount
    FROM (SELECT DISTINCT id, customer_id, currency, amount, settled_at
          FROM transaction_events
          WHERE status = 'Settled' AND settled_at IS NOT NULL AND customer_id IS NOT NULL)
    GROUP BY ALL
)
SELECT *,
       sum(charged_amount - refunded_amount)
           OVER (PARTITION BY customer_id, currency ORDER BY settle_date) AS running_net
FROM days
