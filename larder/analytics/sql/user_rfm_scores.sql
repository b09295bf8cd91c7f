WITH $baskets,
last_orders AS (
    SELECT user_id,
           if(days_since_prior_order BETWEEN 0 AND 30, days_since_prior_order, 30) AS recency_days
    FROM order_history
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
),
users AS (
    SELECT user_id, recency_days, count(*) AS basket_count, sum(len(products))::BIGINT AS item_count
    FROM baskets JOIN last_orders USING (user_id)
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY basket_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY item_count) - 1) // count(*) OVER ())::INT AS volume_score
FROM users
