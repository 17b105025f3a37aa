WITH settled AS (
    SELECT customer_id, amount, (created_at AT TIME ZONE 'UTC')::DATE AS day
    FROM transaction_events
    WHERE status = 'Settled' AND created_at IS NOT NULL
)
SELECT customer_id,
       snapshot_date,
       count(amount) AS one_week_total_count,
       sum(abs(amount)) AS one_week_total_amount,
       count(DISTINCT day)::INT AS active_days
FROM (SELECT *, day + unnest(range(7))::INT AS snapshot_date FROM settled)
WHERE snapshot_date <= (SELECT max(day) FROM settled)
GROUP BY ALL
