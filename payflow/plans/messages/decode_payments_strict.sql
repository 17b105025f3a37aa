SELECT partition_id, msg_offset, payment_id, amount, customer_id, status, settled_at
FROM ({{checked_payment_messages}})
WHERE reason IS NULL
