-- History and outcomes, and what history says of each user and of each of their products.
history AS (
    SELECT DISTINCT order_id, product_id, user_id,
           dense_rank() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) - 1
               AS later_orders
    FROM order_history JOIN order_products USING (order_id)
    WHERE eval_set = 'prior' AND source_set = 'prior'
),
outcomes AS (
    SELECT DISTINCT order_id, product_id, user_id
    FROM order_history JOIN order_products USING (order_id)
    WHERE eval_set = 'train' AND source_set = 'train'
),
history_users AS (
    SELECT user_id, count(DISTINCT order_id) AS user_orders,
           count(*) / count(DISTINCT order_id) AS user_basket_size
    FROM history GROUP BY ALL
),
history_pairs AS (
    SELECT user_id, product_id, count(*) AS times_ordered, min(later_orders) AS orders_since_last
    FROM history GROUP BY ALL
)
