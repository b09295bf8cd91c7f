WITH $load_text, $silver
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, source_set FROM silver_lines
