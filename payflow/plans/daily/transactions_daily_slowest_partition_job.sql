SELECT date_trunc('day', created_at AT TIME ZONE 'Europe/London') AS window_start,
       window_start + INTERVAL 1 DAY AS window_end,
       sum(abs(amount)) AS total_amount,
       count(amount) AS total_count
FROM ({{transactions_with_partition_watermark}})
WHERE window_end AT TIME ZONE 'Europe/London' > watermark
GROUP BY window_start
