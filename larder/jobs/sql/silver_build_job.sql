WITH $load_text, $silver,
line_rows AS (
    SELECT source_set, len(failed_rules) = 0 AS is_valid,
           concat_ws('/', order_id, product_id, source_set) AS row_key,
           order_id NOT IN (SELECT order_id FROM silver_orders)
           OR product_id NOT IN (SELECT product_id FROM silver_catalog) AS is_orphan
    FROM checked_lines
),
all_rows(table_name, is_valid, row_key, is_orphan) AS (
    SELECT 'orders', len(failed_rules) = 0, order_id::VARCHAR, false FROM checked_orders
    UNION ALL SELECT 'order_products_' || source_set, is_valid, row_key, is_orphan FROM line_rows
    UNION ALL SELECT 'order_products', is_valid, row_key, is_orphan FROM line_rows
    UNION ALL SELECT 'product_catalog', is_valid, product_id::VARCHAR, false FROM checked_catalog
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, is_valid, row_key) AS copies FROM all_rows
)
SELECT table_name,
       count(*) FILTER (is_valid) AS rows_written,
       count(*) FILTER (NOT is_valid) AS rows_quarantined,
       count(DISTINCT row_key) FILTER (is_valid AND copies > 1) AS duplicate_keys,
       count(*) FILTER (is_valid AND is_orphan) AS orphan_rows
FROM unnest(['orders', 'order_products_prior', 'order_products_train', 'order_products',
             'product_catalog']) AS names(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY ALL
