WITH checked AS (
    SELECT id,
           count(*) AS row_count,
           count(*) FILTER (status = 'Pending') = 0 AS no_pending,
           count(*) FILTER (status IN ('Settled', 'Failed')) = 0 AS no_outcome,
           count(DISTINCT status) FILTER (status IN ('Settled', 'Failed')) = 2 AS two_outcomes,
           count(*) FILTER (status IN ('Pending', 'Settled', 'Failed')) < count(*)
               AS unknown_status,
           least(count(created_at), count(customer_id), count(currency), count(amount)) < count(*)
               AS missing_field,
           greatest(count(DISTINCT created_at), count(DISTINCT customer_id),
                    count(DISTINCT currency), count(DISTINCT amount)) > 1 AS twins_differ,
           bool_or((status = 'Settled' AND (settled_at IS NULL OR settled_at < created_at))
                   OR (status = 'Pending' AND settled_at IS NOT NULL)) AS bad_settled_at
    FROM transaction_events
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT id, issue, row_count
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (id, row_count)) INTO NAME issue VALUE applies)
WHERE applies
