WITH RECURSIVE $items, $itemsets
SELECT product_ids, len(product_ids)::INT AS set_size, basket_count, basket_count / n AS support
FROM itemsets, basket_total
