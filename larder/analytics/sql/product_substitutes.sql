WITH $baskets,
shelved AS (
    SELECT user_id, basket_no, product_id, aisle_id
    FROM purchases JOIN product_catalog USING (product_id)
),
upcoming AS (SELECT * REPLACE (basket_no - 1 AS basket_no) FROM shelved),
dropped AS (SELECT * FROM shelved EXCEPT SELECT * FROM upcoming),
added AS (SELECT * FROM upcoming EXCEPT SELECT * FROM shelved)
SELECT dropped.product_id AS from_product_id, added.product_id AS to_product_id, aisle_id,
       count(*) AS switch_count, count(DISTINCT user_id) AS user_count
FROM dropped JOIN added USING (user_id, basket_no, aisle_id)
GROUP BY ALL
HAVING user_count >= 2
