WITH weeks AS (
    SELECT customer_id, count(*) AS added, max(arrived_at) AS changed_at
    FROM transaction_events
    GROUP BY customer_id, date_trunc('week', arrived_at AT TIME ZONE 'UTC')
), running AS (
    SELECT *, (sum(added) OVER (PARTITION BY customer_id ORDER BY changed_at))::BIGINT AS n
    FROM weeks
)
SELECT customer_id, if(n = added, '+I', '+U') AS change_kind, n AS total_count, changed_at
FROM running
UNION ALL
SELECT customer_id, '-U', n - added, changed_at FROM running WHERE n > added
