WITH neighbours AS (
    SELECT payment_id,
           lag(status) OVER reports AS from_status,
           status AS to_status,
           (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER reports) // 1000 AS wait_ms
    FROM payment_events
    WHERE payment_id IS NOT NULL
    WINDOW reports AS (PARTITION BY payment_id ORDER BY arrived_at, status NULLS LAST)
)
SELECT from_status,
       to_status,
       count(*) AS transition_count,
       count(DISTINCT payment_id) AS payment_count,
       max(wait_ms) AS max_wait_ms
FROM neighbours
WHERE wait_ms IS NOT NULL
GROUP BY ALL
