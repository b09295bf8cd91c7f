WITH $items
SELECT product_a, product_b, pair_baskets, pair_baskets / n AS support,
       pair_baskets / a.basket_count AS confidence_a_to_b,
       pair_baskets / b.basket_count AS confidence_b_to_a,
       pair_baskets * n / (a.basket_count * b.basket_count) AS lift
FROM pairs
JOIN product_counts a ON a.product_id = product_a
JOIN product_counts b ON b.product_id = product_b, basket_total
WHERE product_a < product_b AND pair_baskets >= 5 AND pair_baskets * 10000 >= n
