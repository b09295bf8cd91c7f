-- The five marts per delivery, and whether each row is valid. Follows silver or stored_silver.
past_lines AS (SELECT * FROM silver_lines WHERE source_set = 'prior'),
user_behavior AS (
    SELECT delivery_id, user_id, total_orders, total_products, unique_products, reorder_rate,
           avg_days_between_orders, avg_order_dow, avg_order_hour, weekend_order_ratio,
           total_products / total_orders AS avg_basket_size
    FROM (
        SELECT delivery_id, user_id, count(*) AS total_orders,
               avg(days_since_prior_order) AS avg_days_between_orders,
               avg(order_dow) AS avg_order_dow, avg(order_hour_of_day) AS avg_order_hour,
               avg((order_dow IN (0, 1))::INT) AS weekend_order_ratio
        FROM silver_orders SEMI JOIN past_lines USING (delivery_id, order_id)
        GROUP BY ALL
    )
    JOIN (
        SELECT delivery_id, user_id, count(*) AS total_products,
               count(DISTINCT product_id) AS unique_products, avg(reordered) AS reorder_rate
        FROM silver_orders JOIN past_lines USING (delivery_id, order_id)
        GROUP BY ALL
    ) USING (delivery_id, user_id)
),
reorder_features AS (
    SELECT delivery_id, user_id, product_id, count(*) AS times_ordered,
           sum(reordered)::BIGINT AS times_reordered, avg(add_to_cart_order) AS avg_cart_position,
           max(order_number) AS last_order_number, avg(reordered) AS reorder_ratio
    FROM silver_orders JOIN past_lines USING (delivery_id, order_id)
    GROUP BY ALL
),
product_performance AS (
    SELECT delivery_id, product_id, product_name, aisle_id, aisle, department_id, department,
           count(*) AS total_orders, count(DISTINCT order_id) AS unique_orders,
           avg(reordered) AS reorder_rate, avg(add_to_cart_order) AS avg_cart_position
    FROM past_lines JOIN silver_catalog USING (delivery_id, product_id)
    GROUP BY ALL
),
retention_metrics AS (
    SELECT delivery_id, user_id, count(*) AS total_orders,
           CASE WHEN count(*) = 1 THEN 'one_and_done' WHEN count(*) <= 4 THEN 'light_repeat'
                WHEN count(*) <= 11 THEN 'regular' ELSE 'power_user' END AS retention_segment
    FROM silver_orders WHERE eval_set = 'prior'
    GROUP BY delivery_id, user_id
),
temporal_volume AS (
    SELECT delivery_id, order_dow, order_hour_of_day, count(*) AS order_count
    FROM silver_orders WHERE eval_set IN ('prior', 'train', 'test')
    GROUP BY ALL
),
mart_rows(delivery_id, mart, is_valid) AS (
    SELECT delivery_id, 'user_behavior',
           coalesce(reorder_rate BETWEEN 0 AND 1 AND avg_order_dow BETWEEN 0 AND 6
                    AND avg_order_hour BETWEEN 0 AND 23
                    AND avg_days_between_orders BETWEEN 0 AND 30, false)
    FROM user_behavior
    UNION ALL
    SELECT delivery_id, 'reorder_features',
           reorder_ratio BETWEEN 0 AND 1 AND avg_cart_position > 0 AND last_order_number > 0
    FROM reorder_features
    UNION ALL
    SELECT delivery_id, 'product_performance',
           reorder_rate BETWEEN 0 AND 1 AND avg_cart_position > 0
    FROM product_performance
    UNION ALL
    SELECT delivery_id, 'retention_metrics', true FROM retention_metrics
    UNION ALL
    SELECT delivery_id, 'temporal_volume',
           order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
    FROM temporal_volume
)
