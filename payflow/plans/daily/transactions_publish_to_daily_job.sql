WITH received AS (
    SELECT created_at, CASE WHEN abs(rounded) < 100000000 THEN rounded END AS amount
    FROM (SELECT created_at, TRY_CAST(amount::VARCHAR AS DECIMAL(38, 2)) AS rounded
          FROM transaction_outbox)
)
SELECT date_trunc('day', created_at AT TIME ZONE 'UTC') AS window_start,
       window_start + INTERVAL 1 DAY AS window_end,
       sum(abs(amount)) AS total_amount,
       count(amount) AS total_count
FROM received
WHERE created_at IS NOT NULL
GROUP BY window_start
