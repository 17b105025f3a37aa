WITH messages AS (
    SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date
    FROM (SELECT 'payments' AS topic, * FROM payment_messages
          UNION ALL
          SELECT 'transactions' AS topic, * FROM transaction_messages)
), measured AS (
    SELECT *,
           count(msg_key) OVER (PARTITION BY topic, partition_id, arrival_date, msg_key) AS sharing,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at))
               OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS silence_us
    FROM messages
)
SELECT topic,
       partition_id,
       arrival_date,
       count(*) AS message_count,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(sharing) AS top_key_count,
       count(*) FILTER (silence_us > 5000000) AS idle_count
FROM measured
GROUP BY ALL
