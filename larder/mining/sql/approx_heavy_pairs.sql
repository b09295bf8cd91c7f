WITH $items
SELECT product_a, product_b, pair_baskets AS approx_baskets,
       sum(pair_baskets) OVER ()::BIGINT AS total_occurrences
FROM pairs WHERE product_a < product_b
QUALIFY pair_baskets * 5000 >= total_occurrences
