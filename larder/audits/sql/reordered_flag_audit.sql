SELECT DISTINCT order_id, product_id, reordered, user_id, order_number,
       min(order_number) OVER (PARTITION BY user_id, product_id) AS first_order_number,
       (order_number > first_order_number)::INT AS expected_flag
FROM order_products JOIN order_history USING (order_id)
QUALIFY reordered <> expected_flag
