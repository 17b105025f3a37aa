SELECT customer_id,
       (settled_at AT TIME ZONE 'UTC')::DATE AS settle_date,
       count(*) FILTER (is_payment) AS payment_count,
       coalesce(sum(amount) FILTER (is_payment), 0) AS payment_amount,
       count(*) FILTER (NOT is_payment) AS transaction_count,
       coalesce(sum(amount) FILTER (NOT is_payment), 0) AS transaction_amount
FROM (SELECT true AS is_payment, customer_id, status, settled_at, amount FROM payment_events
      UNION ALL
      SELECT false, customer_id, status, settled_at, amount FROM transaction_events)
WHERE status = 'Settled' AND settled_at IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
