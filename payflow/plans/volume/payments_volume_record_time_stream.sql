SELECT customer_id,
       time_bucket(INTERVAL 10 MINUTE, arrived_at, 'UTC') AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) AS payment_count
FROM ({{checked_payment_messages}})
WHERE reason IS NULL AND status = 'Settled'
GROUP BY customer_id, window_start
