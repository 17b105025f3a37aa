SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
       count(*) AS message_count,
       count(*) - count(body) AS skipped_count,
       count(body) - count(body ->> 'amount') AS absent_amount_count,
       count(body ->> 'amount') - count(amount) AS unreadable_amount_count,
       count(body) - count(body ->> 'createdAt') AS absent_time_count,
       count(body ->> 'createdAt') - count(created_at) AS unreadable_time_count,
       count(amount) FILTER (created_at IS NOT NULL) AS usable_count
FROM ({{checked_transaction_messages}})
GROUP BY ALL
