WITH checks(check_no, check_name, rows_checked, violations) AS (
    SELECT 1, 'duplicate_orders', count(*),
           (SELECT count(*) FROM (
               SELECT 1 FROM order_history GROUP BY order_id HAVING count(*) > 1))
    FROM order_history
    UNION ALL
    SELECT 2, 'duplicate_products', count(*),
           (SELECT count(*) FROM (
               SELECT 1 FROM product_catalog GROUP BY product_id HAVING count(*) > 1))
    FROM product_catalog
    UNION ALL
    SELECT 3, 'duplicate_lines', count(*),
           (SELECT count(*) FROM (
               SELECT 1 FROM order_products
               GROUP BY order_id, product_id, source_set HAVING count(*) > 1))
    FROM order_products
    UNION ALL
    SELECT 4, 'orphan_orders', count(*),
           count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_history))
    FROM order_products
    UNION ALL
    SELECT 5, 'orphan_products', count(*),
           count(*) FILTER (product_id NOT IN (SELECT product_id FROM product_catalog))
    FROM order_products
)
SELECT *, violations = 0 AS passed FROM checks
