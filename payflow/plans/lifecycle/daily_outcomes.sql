WITH per_id AS (
    SELECT (min(created_at) AT TIME ZONE 'UTC')::DATE AS created_date,
           max(abs(amount)) AS amount,
           CASE WHEN bool_or(status = 'Settled') THEN 'settled'
                WHEN bool_or(status = 'Failed') THEN 'failed'
                ELSE 'open' END AS outcome
    FROM transaction_events
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT created_date,
       count(*) FILTER (outcome = 'settled') AS settled_count,
       count(*) FILTER (outcome = 'failed') AS failed_count,
       count(*) FILTER (outcome = 'open') AS open_count,
       coalesce(sum(amount) FILTER (outcome = 'settled'), 0) AS settled_amount,
       coalesce(sum(amount) FILTER (outcome = 'failed'), 0) AS failed_amount,
       coalesce(sum(amount) FILTER (outcome = 'open'), 0) AS open_amount
FROM per_id
WHERE created_date IS NOT NULL
GROUP BY ALL
