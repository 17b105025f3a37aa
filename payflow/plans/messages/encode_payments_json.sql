SELECT payment_id,
       '{"paymentId":' || coalesce(to_json(payment_id)::VARCHAR, 'null')
       || ',"amount":' || coalesce(amount::VARCHAR, 'null')
       || ',"customerId":' || coalesce(to_json(customer_id)::VARCHAR, 'null')
       || ',"status":' || coalesce(to_json(status)::VARCHAR, 'null')
       || ',"settledAt":' || coalesce(regexp_replace(
              strftime(settled_at AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%fZ"'),
              '(\.000)?000Z', 'Z'), 'null')
       || '}' AS msg_value
FROM payment_events
