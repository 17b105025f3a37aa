SELECT '{"customerId":' || coalesce(to_json(customer_id)::VARCHAR, 'null')
       || ',"totalAmount":' || total_amount
       || ',"count":' || payment_count
       || ',"windowStart":' || strftime(window_start AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%SZ"')
       || ',"windowEnd":' || strftime(window_end AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%SZ"')
       || '}' AS msg_key,
       msg_key AS msg_value
FROM ({{volume_of_valid_messages}})
