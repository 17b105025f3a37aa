SELECT partition_id, msg_offset, id, status, created_at, settled_at, customer_id, currency, amount
FROM ({{checked_transaction_messages}})
WHERE body IS NOT NULL
