WITH $load_text, $silver
SELECT * EXCLUDE (delivery_id, original, failed_rules) FROM silver_orders
