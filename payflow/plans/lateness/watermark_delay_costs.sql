WITH counted AS (
    SELECT 'payments' AS feed, amount, epoch_us(watermark_at) - epoch_us(window_end) AS overrun_us
    FROM ({{payments_with_watermark}})
    UNION ALL
    SELECT 'transactions',
           amount,
           max(epoch_us(created_at)) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(date_trunc('day', created_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY)
    FROM transaction_events
    WHERE created_at IS NOT NULL
), choices AS (
    SELECT feed, unnest([0, 5, 60, 600, 3600, 86400, 604800])::BIGINT AS delay_seconds
    FROM (VALUES ('payments'), ('transactions')) AS feeds (feed)
)
SELECT choices.feed,
       delay_seconds,
       count(counted.feed) AS row_count,
       count(*) FILTER (overrun_us >= delay_seconds * 1000000) AS dropped_count,
       coalesce(sum(abs(amount)) FILTER (overrun_us >= delay_seconds * 1000000), 0)
           AS dropped_amount
FROM choices LEFT JOIN counted ON choices.feed = counted.feed
GROUP BY ALL
