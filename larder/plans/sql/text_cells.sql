-- Every source field of the six text tables as a row.
cells AS (
    SELECT 'raw_orders' AS table_name, column_name, cell FROM raw_orders
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL
    SELECT 'raw_order_products_prior', column_name, cell FROM raw_order_products_prior
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL
    SELECT 'raw_order_products_train', column_name, cell FROM raw_order_products_train
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL
    SELECT 'raw_products', column_name, cell FROM raw_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL
    SELECT 'raw_aisles', column_name, cell FROM raw_aisles
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL
    SELECT 'raw_departments', column_name, cell FROM raw_departments
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
),
source_columns AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('raw_orders', ['order_id', 'user_id', 'eval_set', 'order_number', 'order_dow',
                        'order_hour_of_day', 'days_since_prior_order']),
        ('raw_order_products_prior', ['order_id', 'product_id', 'add_to_cart_order', 'reordered']),
        ('raw_order_products_train', ['order_id', 'product_id', 'add_to_cart_order', 'reordered']),
        ('raw_products', ['product_id', 'product_name', 'aisle_id', 'department_id']),
        ('raw_aisles', ['aisle_id', 'aisle']),
        ('raw_departments', ['department_id', 'department'])
    ) AS listed(table_name, names)
)
