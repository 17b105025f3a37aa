SELECT customer_id, window_start, window_end,
       count(*) AS payment_count,
       count(DISTINCT payment_id) AS distinct_payments,
       list(amount ORDER BY amount NULLS LAST)[(count(amount) + 1) // 2] AS median_amount,
       max(amount) AS max_amount,
       first(payment_id ORDER BY settled_at, payment_id NULLS FIRST) AS first_payment_id,
       last(payment_id ORDER BY settled_at, payment_id NULLS FIRST) AS last_payment_id
FROM ({{windowed_settled_payments}})
GROUP BY customer_id, window_start, window_end
