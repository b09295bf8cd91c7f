WITH $load_text, $silver,
flagged AS (
    SELECT order_id, product_id, source_set, _ingestion_timestamp,
           NOT EXISTS (FROM typed_orders o WHERE o.order_id = l.order_id) AS missing_order,
           NOT EXISTS (FROM typed_products p WHERE p.product_id = l.product_id) AS missing_product
    FROM typed_lines l
)
SELECT * FROM flagged WHERE missing_order OR missing_product
