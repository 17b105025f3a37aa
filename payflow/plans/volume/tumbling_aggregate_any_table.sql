SELECT event_type,
       date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS row_count,
       count(*) FILTER (isfinite(value)) AS value_count,
       sum(abs(value)) FILTER (isfinite(value)) AS total_abs_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
