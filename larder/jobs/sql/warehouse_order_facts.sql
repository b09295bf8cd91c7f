SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       count(product_id) AS line_count,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT product_id) FILTER (reordered = 1) AS reordered_products,
       count(DISTINCT aisle_id) AS aisle_count,
       count(DISTINCT department_id) AS department_count,
       first(product_id ORDER BY add_to_cart_order, product_id) AS first_product_id
FROM order_history
LEFT JOIN order_products USING (order_id)
LEFT JOIN product_catalog USING (product_id)
GROUP BY ALL
