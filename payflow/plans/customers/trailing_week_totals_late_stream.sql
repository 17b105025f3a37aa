WITH arrivals AS (
    SELECT *, date_trunc('week', arrived_at AT TIME ZONE 'UTC') AS delivery
    FROM ({{checked_transaction_messages}})
), watermarks AS (
    SELECT delivery,
           max(max(created_at)) OVER (
               ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS met
    FROM arrivals
    GROUP BY delivery
)
SELECT id, customer_id, created_at,
       abs(amount) AS abs_amount,
       count(amount) OVER week AS one_week_total_count,
       sum(abs(amount)) OVER week AS one_week_total_amount
FROM arrivals JOIN watermarks USING (delivery)
WHERE status = 'Settled' AND created_at > coalesce(met, '-infinity')
WINDOW week AS (
    PARTITION BY customer_id ORDER BY created_at AT TIME ZONE 'UTC'
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW
)
