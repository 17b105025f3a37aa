SELECT * FROM ({{payments_with_watermark}}) WHERE watermark_at >= window_end
