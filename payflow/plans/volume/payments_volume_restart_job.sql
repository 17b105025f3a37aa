WITH deliveries AS (
    SELECT date_trunc('week', arrived_at AT TIME ZONE 'UTC') AS week, max(settled_at) AS latest
    FROM payment_events
    GROUP BY ALL
), watermarks AS (
    SELECT week,
           max(latest) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS met,
           max(latest) OVER () AS last
    FROM deliveries
)
SELECT customer_id, window_start, window_end,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) AS payment_count
FROM ({{windowed_settled_payments}})
JOIN watermarks ON week = date_trunc('week', arrived_at AT TIME ZONE 'UTC')
WHERE (met IS NULL OR window_end > met) AND window_end <= last
GROUP BY ALL
