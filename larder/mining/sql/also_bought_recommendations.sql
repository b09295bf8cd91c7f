WITH $baskets,
neighbours AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS strength
    FROM purchases a JOIN purchases b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY strength DESC, neighbour) <= 20
),
owned AS (SELECT DISTINCT user_id, product_id FROM purchases),
candidates AS (
    SELECT user_id, neighbour AS product_id, sum(strength)::BIGINT AS score
    FROM owned JOIN neighbours USING (product_id)
    GROUP BY user_id, neighbour
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank_no,
       product_id, score
FROM candidates ANTI JOIN owned USING (user_id, product_id)
QUALIFY rank_no <= 5
