SELECT customer_id, count(id) AS total_count FROM transaction_events GROUP BY ALL
