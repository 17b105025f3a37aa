SELECT customer_id, window_start, total_amount,
       count(*) OVER history AS history_windows,
       sum(total_amount) OVER history AS history_amount
FROM ({{payments_volume}})
WHERE customer_id IS NOT NULL
WINDOW history AS (
    PARTITION BY customer_id ORDER BY epoch_ms(window_start)
    RANGE BETWEEN 168 * 3600 * 1000 PRECEDING AND 1 PRECEDING
)
QUALIFY history_windows >= 5
    AND history_amount > 0
    AND total_amount * history_windows > 5 * history_amount
