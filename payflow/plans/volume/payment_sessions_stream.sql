WITH marked AS (
    SELECT *,
           settled_at > lag(settled_at) OVER (PARTITION BY customer_id ORDER BY settled_at)
                        + INTERVAL 10 MINUTE AS follows_gap
    FROM payment_events
    WHERE status = 'Settled' AND settled_at IS NOT NULL AND customer_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_gap) OVER (PARTITION BY customer_id ORDER BY settled_at)
               AS burst
    FROM marked
)
SELECT customer_id,
       min(settled_at) AS session_start,
       max(settled_at) + INTERVAL 10 MINUTE AS session_end,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) AS payment_count
FROM numbered
GROUP BY customer_id, burst
