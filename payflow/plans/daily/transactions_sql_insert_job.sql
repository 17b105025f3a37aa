SELECT currency,
       date_trunc('hour', created_at AT TIME ZONE 'UTC') AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       sum(abs(amount)) AS total_amount,
       count(amount) AS total_count,
       max(settled_at) AS last_settled_at
FROM ({{decode_transactions_lenient}})
WHERE status = 'Settled' AND created_at IS NOT NULL
GROUP BY currency, window_start
