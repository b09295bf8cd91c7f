WITH RECURSIVE $items, $itemsets,
splits AS (
    SELECT list_filter(product_ids, lambda id: id <> consequent) AS antecedent, consequent,
           basket_count
    FROM (SELECT *, unnest(product_ids) AS consequent FROM itemsets)
)
SELECT antecedent, consequent, splits.basket_count,
       splits.basket_count / premise.basket_count AS confidence,
       confidence / (alone.basket_count / n) AS lift
FROM splits
JOIN itemsets premise ON premise.product_ids = antecedent
JOIN product_counts alone ON alone.product_id = consequent, basket_total
WHERE 4 * splits.basket_count >= premise.basket_count
