WITH spells AS (
    SELECT min(arrived_at) FILTER (status = 'Pending') AS opened_at,
           min(arrived_at) FILTER (status IN ('Settled', 'Failed')) AS closed_at,
           coalesce(max(abs(amount)) FILTER (status = 'Pending'), 0) AS amount
    FROM transaction_events
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING opened_at < coalesce(closed_at, 'infinity')
), ends AS (
    SELECT opened_at AS happened_at, 1 AS sign, amount FROM spells
    UNION ALL
    SELECT closed_at, -1, -amount FROM spells WHERE closed_at IS NOT NULL
)
SELECT time_bucket(INTERVAL 1 HOUR, happened_at, 'UTC') AS hour_start,
       count(*) FILTER (sign = 1) AS opened_count,
       count(*) FILTER (sign = -1) AS closed_count,
       (sum(sum(sign)) OVER (ORDER BY hour_start))::BIGINT AS open_count,
       sum(sum(amount)) OVER (ORDER BY hour_start) AS open_amount
FROM ends
GROUP BY hour_start
