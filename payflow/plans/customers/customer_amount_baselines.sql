WITH RECURSIVE passes AS (
    SELECT customer_id, count(*) AS amount_count, list((abs(amount) * 100)::HUGEINT) AS cents
    FROM transaction_events
    WHERE status = 'Settled' AND customer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT customer_id,
           amount_count,
           [x FOR x IN cents IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS kept
    FROM (SELECT *, len(cents) AS n, list_sum(cents) AS s, list_sum([x * x FOR x IN cents]) AS q
          FROM passes)
    WHERE len(kept) < n
)
SELECT customer_id,
       amount_count,
       len(cents) AS kept_count,
       list_avg(cents) / 100 AS mean_amount,
       list_stddev_pop(cents) / 100 AS stddev_amount,
       (list_max(cents)::DECIMAL(12, 0) * 0.01)::DECIMAL(10, 2) AS max_kept_amount
FROM passes
QUALIFY kept_count = min(len(cents)) OVER (PARTITION BY customer_id)
