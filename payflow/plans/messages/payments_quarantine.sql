SELECT partition_id, msg_offset, reason, msg_value
FROM ({{checked_payment_messages}})
WHERE reason IS NOT NULL
