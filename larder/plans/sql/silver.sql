-- Typed rows with the rules they break, and the valid ones. Follows load_text or delivered_text.
typed_orders AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(order_id, '^(\d+)(\.\d+)?\z', 1) AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(user_id, '^(\d+)(\.\d+)?\z', 1) AS BIGINT) AS user_id,
        TRY_CAST(regexp_extract(order_number, '^(\d+)(\.\d+)?\z', 1) AS INT) AS order_number,
        TRY_CAST(regexp_extract(order_dow, '^(\d+)(\.\d+)?\z', 1) AS INT) AS order_dow,
        TRY_CAST(regexp_extract(order_hour_of_day, '^(\d+)(\.\d+)?\z', 1) AS INT)
            AS order_hour_of_day,
        nullif(TRY_CAST(regexp_extract(days_since_prior_order, '^\d+(\.\d+)?\z') AS DOUBLE),
               'infinity'::DOUBLE) AS days_since_prior_order
    ), text_orders AS original
    FROM text_orders
),
checked_orders AS (
    SELECT *, list_filter([
        if(order_id IS NULL OR user_id IS NULL OR eval_set IS NULL OR order_number IS NULL
           OR order_dow IS NULL OR order_hour_of_day IS NULL, 'required', NULL),
        if(eval_set NOT IN ('prior', 'train', 'test'), 'eval_set', NULL),
        if(order_number < 1, 'order_number', NULL),
        if(order_dow > 6, 'order_dow', NULL),
        if(order_hour_of_day > 23, 'order_hour', NULL),
        if(days_since_prior_order > 30, 'days_range', NULL),
        if(days_since_prior_order IS NULL AND order_number <> 1, 'days_missing', NULL)
    ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM typed_orders
),
typed_lines AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(order_id, '^(\d+)(\.\d+)?\z', 1) AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(product_id, '^(\d+)(\.\d+)?\z', 1) AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(add_to_cart_order, '^(\d+)(\.\d+)?\z', 1) AS INT)
            AS add_to_cart_order,
        TRY_CAST(regexp_extract(reordered, '^(\d+)(\.\d+)?\z', 1) AS INT) AS reordered
    ), text_lines AS original
    FROM text_lines
),
checked_lines AS (
    SELECT *, list_filter([
        if(order_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL
           OR reordered IS NULL, 'required', NULL),
        if(add_to_cart_order < 1, 'cart_position', NULL),
        if(reordered > 1, 'reordered', NULL)
    ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM typed_lines
),
typed_products AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(product_id, '^(\d+)(\.\d+)?\z', 1) AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(aisle_id, '^(\d+)(\.\d+)?\z', 1) AS BIGINT) AS aisle_id,
        TRY_CAST(regexp_extract(department_id, '^(\d+)(\.\d+)?\z', 1) AS INT) AS department_id
    )
    FROM text_products
),
checked_catalog AS (
    SELECT *, coalesce(
        product_id >= 1 AND aisle_id >= 1 AND department_id >= 1 AND product_name IS NOT NULL
        AND aisle IS NOT NULL AND department IS NOT NULL, false) AS is_valid
    FROM typed_products
    LEFT JOIN (
        SELECT delivery_id, aisle,
               TRY_CAST(regexp_extract(aisle_id, '^(\d+)(\.\d+)?\z', 1) AS BIGINT) AS aisle_id
        FROM text_aisles
    ) USING (delivery_id, aisle_id)
    LEFT JOIN (
        SELECT delivery_id, department,
               TRY_CAST(regexp_extract(department_id, '^(\d+)(\.\d+)?\z', 1) AS INT)
                   AS department_id
        FROM text_departments
    ) USING (delivery_id, department_id)
),
silver_orders AS (SELECT * FROM checked_orders WHERE len(failed_rules) = 0),
silver_lines AS (SELECT * FROM checked_lines WHERE len(failed_rules) = 0),
silver_catalog AS (SELECT * FROM checked_catalog WHERE is_valid)
