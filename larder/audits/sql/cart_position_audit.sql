SELECT order_id, source_set, count(*) AS line_count,
       count(DISTINCT add_to_cart_order) AS distinct_positions,
       min(add_to_cart_order) AS min_position, max(add_to_cart_order) AS max_position,
       greatest(max(add_to_cart_order), 0)
       - count(DISTINCT add_to_cart_order) FILTER (add_to_cart_order >= 1) AS missing_positions
FROM order_products
GROUP BY order_id, source_set
HAVING list(add_to_cart_order ORDER BY add_to_cart_order) <> generate_series(1, count(*))
