WITH RECURSIVE $items,
links AS (
    SELECT product_a, product_b
    FROM pairs
    JOIN product_counts a ON a.product_id = product_a
    JOIN product_counts b ON b.product_id = product_b
    WHERE pair_baskets >= 5 AND 10 * pair_baskets >= greatest(a.basket_count, b.basket_count)
),
reachable(product_id, relative) AS (
    SELECT product_id, product_id FROM product_counts
    UNION
    SELECT product_id, product_b FROM reachable JOIN links ON relative = product_a
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY ALL
