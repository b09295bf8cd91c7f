WITH $load_text, $silver
SELECT order_id, product_id, add_to_cart_order, reordered, source_set, _ingestion_timestamp,
       'kept' AS origin
FROM order_products ANTI JOIN silver_lines USING (order_id)
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered, source_set, _ingestion_timestamp,
       if(order_id IN (SELECT order_id FROM order_products), 'replaced', 'new')
FROM silver_lines
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY _ingestion_timestamp DESC, source_set = 'train' DESC, add_to_cart_order DESC,
             reordered DESC
) = 1
