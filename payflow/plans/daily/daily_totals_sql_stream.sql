-- All days but the latest, which the watermark has not passed.
SELECT * FROM ({{transactions_daily_job}}) QUALIFY window_start < max(window_start) OVER ()
