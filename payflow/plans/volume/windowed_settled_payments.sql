-- The settled payments that have a time, each with the bounds of its ten-minute window.
SELECT *,
       time_bucket(INTERVAL 10 MINUTE, settled_at, 'UTC') AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end
FROM payment_events
WHERE status = 'Settled' AND settled_at IS NOT NULL
