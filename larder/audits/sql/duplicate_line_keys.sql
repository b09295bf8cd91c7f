WITH $load_text, $silver
SELECT order_id, product_id, source_set, count(*) AS row_count,
       count(DISTINCT (add_to_cart_order, reordered)) AS versions
FROM typed_lines
GROUP BY ALL
HAVING count(*) > 1
