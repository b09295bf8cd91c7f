WITH moves AS (
    SELECT lag(aisle_id) OVER (PARTITION BY order_id ORDER BY min(add_to_cart_order), product_id)
               AS from_aisle_id,
           aisle_id AS to_aisle_id
    FROM order_products JOIN product_catalog USING (product_id)
    WHERE source_set = 'prior'
    GROUP BY order_id, product_id, aisle_id
)
SELECT from_aisle_id, to_aisle_id, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_aisle_id) AS probability
FROM moves WHERE from_aisle_id IS NOT NULL
GROUP BY from_aisle_id, to_aisle_id
