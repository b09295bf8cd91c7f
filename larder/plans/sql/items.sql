-- All baskets on prior lines, and every ordered pair of different products in them.
items AS (SELECT DISTINCT order_id, product_id FROM order_products WHERE source_set = 'prior'),
product_counts AS (SELECT product_id, count(*) AS basket_count FROM items GROUP BY ALL),
basket_total AS (SELECT count(DISTINCT order_id) AS n FROM items),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
