WITH numbered AS (
    SELECT customer_id,
           arrived_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at) AS n
    FROM transaction_events
)
SELECT customer_id, if(n = 1, '+I', '+U') AS change_kind, n AS total_count, arrived_at AS changed_at
FROM numbered
UNION ALL
SELECT customer_id, '-U', n - 1, arrived_at FROM numbered WHERE n > 1
