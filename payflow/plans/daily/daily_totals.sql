SELECT date_trunc('day', created_at AT TIME ZONE 'UTC') AS window_start,
       window_start + INTERVAL 1 DAY AS window_end,
       sum(abs(amount)) AS total_amount,
       count(amount) AS total_count
FROM transaction_events
WHERE created_at IS NOT NULL
GROUP BY window_start
