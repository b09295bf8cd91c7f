-- The baskets of known orders, numbered per user, and the purchases in them.
baskets AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS basket_no,
           count(*) OVER (PARTITION BY user_id) AS user_baskets
    FROM order_history
    JOIN (
        SELECT order_id, list(DISTINCT product_id) AS products
        FROM order_products WHERE source_set = 'prior' GROUP BY ALL
    ) USING (order_id)
),
purchases AS (SELECT * EXCLUDE (products), unnest(products) AS product_id FROM baskets)
