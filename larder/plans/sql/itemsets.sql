-- The frequent sets, each grown from the set without its greatest product. Follows items.
threshold AS (SELECT greatest(10, n / 500) AS min_baskets FROM basket_total),
frequent_items AS (
    SELECT order_id, product_id FROM items JOIN product_counts USING (product_id), threshold
    WHERE basket_count >= min_baskets
),
holders(product_ids, order_id) AS (
    SELECT [product_id], order_id FROM frequent_items
    UNION ALL
    SELECT list_append(product_ids, product_id), order_id
    FROM holders JOIN frequent_items USING (order_id), threshold
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= min_baskets
),
itemsets AS (SELECT product_ids, count(*) AS basket_count FROM holders GROUP BY ALL)
