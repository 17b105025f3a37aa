-- Ten-minute customer volumes of the valid payment messages.
SELECT customer_id,
       time_bucket(INTERVAL 10 MINUTE, settled_at, 'UTC') AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) AS payment_count
FROM ({{decode_payments_strict}})
WHERE status = 'Settled' AND settled_at IS NOT NULL
GROUP BY customer_id, window_start
