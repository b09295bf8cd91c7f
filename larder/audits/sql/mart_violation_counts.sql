WITH $stored_silver, $marts,
rules AS (
    SELECT mart, generate_subscripts(ordered, 1)::INT AS rule_no, unnest(ordered) AS rule_name
    FROM (VALUES
        ('user_behavior', ['required', 'total_orders', 'total_products', 'unique_products',
                           'avg_basket_size', 'reorder_rate', 'weekend_order_ratio',
                           'avg_order_dow', 'avg_order_hour', 'avg_days_between_orders']),
        ('reorder_features', ['required', 'times_ordered', 'avg_cart_position',
                              'last_order_number', 'times_reordered', 'reorder_ratio']),
        ('product_performance', ['required', 'total_orders', 'unique_orders', 'avg_cart_position',
                                 'reorder_rate']),
        ('retention_metrics', ['required', 'total_orders', 'retention_segment']),
        ('temporal_volume', ['required', 'order_dow', 'order_hour_of_day', 'order_count'])
    ) AS listed(mart, names), LATERAL (SELECT names[:1] || ['unique_key'] || names[2:] AS ordered)
),
-- Whether each row keeps its mart's rules, in the order above. Only the mean gap can be null.
verdicts(mart, kept) AS (
    SELECT 'user_behavior',
           [avg_days_between_orders IS NOT NULL, count(*) OVER (PARTITION BY user_id) = 1,
            total_orders > 0, total_products > 0,
            unique_products > 0, avg_basket_size > 0, reorder_rate BETWEEN 0 AND 1,
            weekend_order_ratio BETWEEN 0 AND 1, avg_order_dow BETWEEN 0 AND 6,
            avg_order_hour BETWEEN 0 AND 23, avg_days_between_orders BETWEEN 0 AND 30]
    FROM user_behavior
    UNION ALL
    SELECT 'reorder_features',
           [true, count(*) OVER (PARTITION BY user_id, product_id) = 1,
            times_ordered > 0, avg_cart_position > 0, last_order_number > 0,
            times_reordered BETWEEN 0 AND times_ordered, reorder_ratio BETWEEN 0 AND 1]
    FROM reorder_features
    UNION ALL
    SELECT 'product_performance',
           [true, count(*) OVER (PARTITION BY product_id) = 1,
            total_orders > 0, unique_orders > 0, avg_cart_position > 0,
            reorder_rate BETWEEN 0 AND 1]
    FROM product_performance
    UNION ALL
    SELECT 'retention_metrics',
           [true, count(*) OVER (PARTITION BY user_id) = 1,
            total_orders > 0, retention_segment IS NOT NULL]
    FROM retention_metrics
    UNION ALL
    SELECT 'temporal_volume',
           [true, count(*) OVER (PARTITION BY order_dow, order_hour_of_day) = 1,
            order_dow BETWEEN 0 AND 6, order_hour_of_day BETWEEN 0 AND 23, order_count > 0]
    FROM temporal_volume
)
SELECT mart, rule_no, rule_name, count(*) FILTER (NOT kept[rule_no]) AS bad_rows,
       count(*) FILTER (list_position(kept, false) = rule_no) AS first_failures
FROM rules LEFT JOIN verdicts USING (mart)
GROUP BY ALL
