SELECT customer_id,
       grain,
       date_trunc(grain, window_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period_start,
       sum(windows.total_amount) AS total_amount,
       sum(payment_count)::BIGINT AS payment_count,
       count(*) AS window_count,
       max(windows.total_amount) AS peak_window_amount
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM ({{payments_volume}})) AS windows
GROUP BY ALL
