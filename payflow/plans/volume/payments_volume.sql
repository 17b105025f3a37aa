SELECT customer_id, window_start, window_end,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) AS payment_count
FROM ({{windowed_settled_payments}})
GROUP BY ALL
