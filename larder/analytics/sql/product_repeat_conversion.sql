WITH $baskets,
trials AS (
    SELECT product_id, list(basket_no ORDER BY basket_no) AS numbers
    FROM purchases GROUP BY user_id, product_id, user_baskets
    HAVING min(basket_no) + 3 <= user_baskets
)
SELECT product_id, count(*) AS triers, count(*) FILTER (numbers[2] <= numbers[1] + 3) AS repeaters,
       repeaters / triers AS repeat_rate
FROM trials GROUP BY product_id
