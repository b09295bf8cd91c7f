-- The tables before the load stand as delivery 0, and those after it as delivery 1.
WITH new_orders AS (WITH $load_text, $silver SELECT * FROM silver_orders),
new_lines AS (WITH $load_text, $silver SELECT * FROM silver_lines),
new_products AS (WITH $load_text, $silver SELECT * FROM silver_catalog),
merged_orders AS (
    FROM (FROM order_history UNION ALL BY NAME FROM new_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingestion_timestamp DESC, delivery_id NULLS LAST, user_id DESC, eval_set DESC,
                 order_number DESC, order_dow DESC, order_hour_of_day DESC,
                 days_since_prior_order DESC NULLS LAST
    ) = 1
),
merged_lines AS (
    FROM order_products ANTI JOIN new_lines USING (order_id)
    UNION ALL BY NAME
    FROM new_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY _ingestion_timestamp DESC, source_set DESC, add_to_cart_order DESC, reordered DESC
    ) = 1
),
merged_products AS (
    FROM (FROM product_catalog UNION ALL BY NAME FROM new_products)
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY _ingestion_timestamp DESC, product_name DESC, aisle_id DESC, department_id DESC,
                 aisle DESC, department DESC
    ) = 1
),
silver_orders AS (
    SELECT *, 0 AS delivery_id FROM order_history
    UNION ALL BY NAME SELECT * REPLACE (1 AS delivery_id) FROM merged_orders
),
silver_lines AS (
    SELECT *, 0 AS delivery_id FROM order_products
    UNION ALL BY NAME SELECT * REPLACE (1 AS delivery_id) FROM merged_lines
),
silver_catalog AS (
    SELECT *, 0 AS delivery_id FROM product_catalog
    UNION ALL BY NAME SELECT * REPLACE (1 AS delivery_id) FROM merged_products
),
$marts,
states(delivery_id, mart, mart_key, main_count, numbers, names) AS (
    SELECT delivery_id, 'user_behavior', [user_id], total_orders,
           [total_products, unique_products, reorder_rate, avg_days_between_orders, avg_order_dow,
            avg_order_hour, weekend_order_ratio, avg_basket_size], ''
    FROM user_behavior
    UNION ALL
    SELECT delivery_id, 'reorder_features', [user_id, product_id], times_ordered,
           [times_reordered, avg_cart_position, last_order_number, reorder_ratio], ''
    FROM reorder_features
    UNION ALL
    SELECT delivery_id, 'product_performance', [product_id], total_orders,
           [unique_orders, reorder_rate, avg_cart_position],
           concat_ws(chr(0), product_name, aisle_id, aisle, department_id, department)
    FROM product_performance
    UNION ALL
    SELECT delivery_id, 'retention_metrics', [user_id], total_orders, [], retention_segment
    FROM retention_metrics
    UNION ALL
    SELECT delivery_id, 'temporal_volume', [order_dow, order_hour_of_day], order_count, [], ''
    FROM temporal_volume
)
SELECT mart, mart_key,
       CASE WHEN was.main_count IS NULL THEN 'inserted' WHEN now.main_count IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       was.main_count AS old_count, now.main_count AS new_count
FROM (FROM states WHERE delivery_id = 0) was
FULL JOIN (FROM states WHERE delivery_id = 1) now USING (mart, mart_key)
WHERE was.main_count IS DISTINCT FROM now.main_count OR was.names <> now.names
   OR len(list_filter(
          list_zip(was.numbers, now.numbers),
          lambda pair: pair[1] IS DISTINCT FROM pair[2]
                       AND (abs(pair[1] - pair[2]) <= 1e-9) IS NOT TRUE)) > 0
