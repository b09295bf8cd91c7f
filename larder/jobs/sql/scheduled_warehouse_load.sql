WITH $delivered_files, $delivered_text, $silver, $marts, $outcomes_of_deliveries,
measures AS (
    SELECT mart, generate_subscripts(names, 1) AS place, unnest(names) AS measure
    FROM (VALUES
        ('user_behavior', ['total_orders', 'total_products', 'unique_products', 'reorder_rate',
                           'avg_days_between_orders', 'avg_order_dow', 'avg_order_hour',
                           'weekend_order_ratio', 'avg_basket_size']),
        ('reorder_features', ['times_ordered', 'times_reordered', 'avg_cart_position',
                              'last_order_number', 'reorder_ratio']),
        ('product_performance', ['total_orders', 'unique_orders', 'reorder_rate',
                                 'avg_cart_position']),
        ('retention_metrics', ['total_orders']),
        ('temporal_volume', ['order_count'])
    ) AS listed(mart, names)
),
figures(delivery_id, mart, numbers) AS (
    SELECT delivery_id, 'user_behavior',
           [total_orders, total_products, unique_products, reorder_rate, avg_days_between_orders,
            avg_order_dow, avg_order_hour, weekend_order_ratio, avg_basket_size]
    FROM user_behavior
    UNION ALL
    SELECT delivery_id, 'reorder_features',
           [times_ordered, times_reordered, avg_cart_position, last_order_number, reorder_ratio]
    FROM reorder_features
    UNION ALL
    SELECT delivery_id, 'product_performance',
           [total_orders, unique_orders, reorder_rate, avg_cart_position]
    FROM product_performance
    UNION ALL SELECT delivery_id, 'retention_metrics', [total_orders] FROM retention_metrics
    UNION ALL SELECT delivery_id, 'temporal_volume', [order_count] FROM temporal_volume
)
SELECT delivery_id, mart, measure, count(numbers) AS row_count,
       coalesce(sum(numbers[place]), 0) AS total
FROM (SELECT * FROM deliveries, measures WHERE outcome = 'complete')
LEFT JOIN figures USING (delivery_id, mart)
GROUP BY ALL
