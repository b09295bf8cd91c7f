SELECT CASE grouping(department_id, aisle_id) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department'
            ELSE 'total' END AS grain,
       department_id, aisle_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS buyer_count, avg((reordered = 1)::INT) AS reorder_share
FROM order_products JOIN order_history USING (order_id) JOIN product_catalog USING (product_id)
WHERE source_set = 'prior'
GROUP BY ROLLUP (department_id, aisle_id)
HAVING count(*) > 0
