SELECT customer_id,
       window_end - INTERVAL 10 MINUTE AS window_start,
       coalesce(sum(amount) FILTER (NOT late), 0) AS emitted_amount,
       count(*) FILTER (NOT late) AS emitted_count,
       coalesce(sum(amount), 0) AS correct_amount,
       count(*) AS correct_count
FROM (SELECT *, coalesce(watermark_at >= window_end, false) AS late
      FROM ({{payments_with_watermark}}))
GROUP BY customer_id, window_end
HAVING bool_or(late)
