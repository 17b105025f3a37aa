-- Every transaction message with the watermark of the slowest waking partition as it arrived.
WITH arrivals AS MATERIALIZED (
    SELECT partition_id, arrived_at, created_at, amount FROM ({{checked_transaction_messages}})
), clocks AS (
    SELECT DISTINCT partition_id,
           arrived_at AS heard_at,
           max(created_at) OVER (PARTITION BY partition_id ORDER BY arrived_at) AS clock
    FROM arrivals
), questions AS (
    SELECT arrived_at, unnest((SELECT list(DISTINCT partition_id) FROM arrivals)) AS asked
    FROM (SELECT DISTINCT arrived_at FROM arrivals)
), slowest AS (
    SELECT arrived_at,
           coalesce(min(clock) FILTER (arrived_at <= heard_at + INTERVAL 5 SECOND), max(clock))
               AS clock
    FROM questions ASOF LEFT JOIN clocks ON asked = partition_id AND arrived_at > heard_at
    GROUP BY arrived_at
)
SELECT *
FROM arrivals
JOIN (SELECT arrived_at, coalesce(max(clock) OVER (ORDER BY arrived_at), '-infinity') AS watermark
      FROM slowest) USING (arrived_at)
