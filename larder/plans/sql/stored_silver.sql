-- The typed history as the silver tables of a single delivery.
silver_orders AS (SELECT 0 AS delivery_id, * FROM order_history),
silver_lines AS (SELECT 0 AS delivery_id, * FROM order_products),
silver_catalog AS (SELECT 0 AS delivery_id, * FROM product_catalog)
