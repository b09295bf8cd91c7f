WITH $load_text, $silver
SELECT DISTINCT order_id, user_id, product_id, source_set
FROM typed_orders o JOIN typed_lines l USING (order_id)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  AND abs(epoch_us(o._ingestion_timestamp) - epoch_us(l._ingestion_timestamp)) <= 3600000000
