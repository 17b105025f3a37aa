WITH delays AS (
    SELECT (created_at AT TIME ZONE 'UTC')::DATE AS created_date,
           (epoch_us(settled_at) - epoch_us(created_at)) // 1000 AS delay_ms
    FROM transaction_events
    WHERE status = 'Settled' AND id IS NOT NULL AND settled_at >= created_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY settled_at, created_at) = 1
)
SELECT created_date,
       count(*) AS transaction_count,
       list(delay_ms ORDER BY delay_ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(delay_ms ORDER BY delay_ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
       list(delay_ms ORDER BY delay_ms)[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(delay_ms) AS max_ms,
       count(*) FILTER (delay_ms > 3600000) AS over_hour_count
FROM delays
GROUP BY created_date
