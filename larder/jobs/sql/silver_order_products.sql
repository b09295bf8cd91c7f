WITH $load_text, $silver
SELECT order_id, product_id, add_to_cart_order, reordered, source_set, _ingestion_timestamp,
       _source_file
FROM silver_lines
