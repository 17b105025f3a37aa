SELECT partition_id,
       msg_offset,
       epoch_ms(coalesce(payload_time, arrived_at)) AS event_time_ms,
       CASE WHEN payload_time IS NULL THEN 'record' ELSE 'payload' END AS time_source
FROM (
    SELECT partition_id,
           msg_offset,
           date_trunc('millisecond', arrived_at) AS arrived_at,
           CASE WHEN reason IS NULL THEN date_trunc('millisecond', settled_at) END AS payload_time
    FROM ({{checked_payment_messages}})
)
