WITH placed AS (
    SELECT amount,
           created_at AT TIME ZONE 'UTC' AS created,
           date_trunc('day', created) AS window_start,
           window_start + INTERVAL 1 DAY AS window_end,
           date_trunc('week', arrived_at AT TIME ZONE 'UTC') AS week
    FROM transaction_events
    WHERE created_at IS NOT NULL
), judged AS (
    SELECT *,
           max(created) OVER (
               ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS met,
           max(created) OVER () AS last
    FROM placed
)
SELECT window_start, window_end, sum(abs(amount)) AS total_amount, count(amount) AS total_count
FROM judged
WHERE (met IS NULL OR window_end > met) AND window_end <= last
GROUP BY ALL
