WITH instants AS (
    SELECT customer_id, created_at, sum(abs(amount)) AS added_amount, count(*) AS added_count
    FROM transaction_events
    WHERE status = 'Settled'
      AND created_at IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, created_at, added_amount,
       sum(added_amount) OVER week AS one_week_total_amount,
       (sum(added_count) OVER week)::BIGINT AS one_week_total_count
FROM instants
WINDOW week AS (
    PARTITION BY customer_id ORDER BY created_at AT TIME ZONE 'UTC'
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW
)
QUALIFY one_week_total_amount > 1000 AND one_week_total_amount - added_amount <= 1000
