SELECT id, customer_id, created_at,
       abs(amount) AS abs_amount,
       count(amount) OVER week AS one_week_total_count,
       sum(abs(amount)) OVER week AS one_week_total_amount
FROM transaction_events
WHERE status = 'Settled' AND created_at IS NOT NULL
WINDOW week AS (
    PARTITION BY customer_id ORDER BY created_at AT TIME ZONE 'UTC'
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW
)
