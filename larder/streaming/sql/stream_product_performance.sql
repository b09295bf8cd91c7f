WITH $load_text, $silver
SELECT product_id, product_name, department, count(*) AS line_count, avg(reordered) AS reorder_rate,
       avg(add_to_cart_order) AS avg_cart_position
FROM silver_lines LEFT JOIN product_catalog USING (product_id)
WHERE source_set = 'prior'
GROUP BY ALL
