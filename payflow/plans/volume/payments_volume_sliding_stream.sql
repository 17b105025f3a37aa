WITH placed AS (
    SELECT customer_id, amount, window_start - to_minutes(10 * unnest(range(6))) AS window_start
    FROM ({{windowed_settled_payments}})
)
SELECT customer_id,
       window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) AS payment_count
FROM placed
GROUP BY ALL
