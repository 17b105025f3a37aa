SELECT (created_at AT TIME ZONE 'UTC')::DATE AS created_date,
       ['currency_status', 'currency', 'status', 'day'][grouping(currency, status) + 1]
           AS breakdown,
       currency,
       status,
       sum(abs(amount)) AS total_amount,
       count(amount) AS total_count
FROM transaction_events
WHERE created_at IS NOT NULL
GROUP BY created_date, CUBE (currency, status)
