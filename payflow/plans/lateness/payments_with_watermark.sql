-- The settled payments that have a time, each with the watermark that met its arrival.
SELECT payment_id, customer_id, amount, settled_at, arrived_at,
       time_bucket(INTERVAL 10 MINUTE, settled_at, 'UTC') + INTERVAL 10 MINUTE AS window_end,
       max(settled_at) OVER (
           ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS watermark_at
FROM payment_events
QUALIFY status = 'Settled' AND settled_at IS NOT NULL
