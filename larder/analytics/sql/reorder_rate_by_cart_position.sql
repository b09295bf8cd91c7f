SELECT DISTINCT department_id, add_to_cart_order,
       count(*) OVER place AS line_count,
       avg((reordered = 1)::INT) OVER place AS reorder_share,
       avg((reordered = 1)::INT) OVER whole AS department_reorder_share,
       cume_dist() OVER (whole ORDER BY add_to_cart_order) AS cumulative_line_share
FROM order_products JOIN product_catalog USING (product_id)
WHERE source_set = 'prior'
WINDOW place AS (PARTITION BY department_id, add_to_cart_order),
       whole AS (PARTITION BY department_id)
