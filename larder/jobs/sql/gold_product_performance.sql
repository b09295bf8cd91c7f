WITH $stored_silver, $marts
SELECT * EXCLUDE (delivery_id) FROM product_performance
