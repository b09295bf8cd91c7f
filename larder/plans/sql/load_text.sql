-- The unchecked load's text tables, as a single delivery.
text_orders AS (SELECT 0 AS delivery_id, * FROM raw_orders),
text_lines AS (
    SELECT 0 AS delivery_id, *, 'prior' AS source_set FROM raw_order_products_prior
    UNION ALL
    SELECT 0, *, 'train' FROM raw_order_products_train
),
text_products AS (SELECT 0 AS delivery_id, * FROM raw_products),
text_aisles AS (SELECT 0 AS delivery_id, * FROM raw_aisles),
text_departments AS (SELECT 0 AS delivery_id, * FROM raw_departments)
