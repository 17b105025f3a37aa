SELECT customer_id, count(*) AS total_count FROM transaction_events GROUP BY ALL
