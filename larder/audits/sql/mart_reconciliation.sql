SELECT user_id,
       count(DISTINCT order_id) FILTER (eval_set = 'prior') AS retention_orders,
       count(DISTINCT order_id) FILTER (product_id IS NOT NULL) AS behavior_orders,
       count(*) FILTER (eval_set = 'prior' AND product_id IS NULL) AS empty_orders,
       count(DISTINCT order_id) FILTER (eval_set <> 'prior' AND product_id IS NOT NULL)
           AS foreign_orders,
       count(product_id) AS line_count,
       count(product_id) - count(DISTINCT (order_id, product_id)) FILTER (product_id IS NOT NULL)
           AS repeated_lines,
       count(product_id) FILTER (product_name IS NULL) AS uncataloged_lines
FROM order_history
LEFT JOIN (SELECT * FROM order_products WHERE source_set = 'prior') USING (order_id)
LEFT JOIN product_catalog USING (product_id)
GROUP BY user_id
HAVING empty_orders + foreign_orders + repeated_lines + uncataloged_lines > 0
