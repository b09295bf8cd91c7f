WITH $items
SELECT aisle_id,
       row_number() OVER (PARTITION BY aisle_id ORDER BY basket_count DESC, product_id)::INT
           AS rank_no,
       product_id, product_name, basket_count,
       basket_count / sum(basket_count) OVER (PARTITION BY aisle_id) AS aisle_share
FROM product_counts JOIN product_catalog USING (product_id)
QUALIFY rank_no <= 10
