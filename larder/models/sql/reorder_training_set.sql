WITH $split,
products AS (
    SELECT product_id, count(*) AS product_buyers,
           avg((times_ordered >= 2)::INT) AS product_repeat_share
    FROM history_pairs GROUP BY ALL
)
SELECT order_id, product_id, user_id, eval_set, user_orders, user_basket_size, times_ordered,
       orders_since_last, product_buyers, product_repeat_share,
       if(eval_set = 'train', (bought IS NOT NULL)::INT, NULL) AS label
FROM order_history
JOIN history_users USING (user_id)
JOIN history_pairs USING (user_id)
JOIN products USING (product_id)
LEFT JOIN (SELECT order_id, product_id, true AS bought FROM outcomes) USING (order_id, product_id)
WHERE eval_set IN ('train', 'test')
