-- The gate at which each delivery stops. Follows delivered_files, delivered_text, silver and marts.
failures(delivery_id, gate, outcome) AS (
    SELECT delivery_id, 1, 'raw_failed' FROM files WHERE audit_status <> 'ok'
    UNION ALL SELECT delivery_id, 2, 'bronze_failed' FROM files WHERE load_status <> 'loaded'
    UNION ALL SELECT delivery_id, 3, 'silver_failed' FROM checked_orders WHERE len(failed_rules) > 0
    UNION ALL SELECT delivery_id, 3, 'silver_failed' FROM checked_lines WHERE len(failed_rules) > 0
    UNION ALL SELECT delivery_id, 3, 'silver_failed' FROM checked_catalog WHERE NOT is_valid
    UNION ALL SELECT delivery_id, 4, 'audit_failed' FROM silver_orders
              GROUP BY delivery_id, order_id HAVING count(*) > 1
    UNION ALL SELECT delivery_id, 4, 'audit_failed' FROM silver_catalog
              GROUP BY delivery_id, product_id HAVING count(*) > 1
    UNION ALL SELECT delivery_id, 4, 'audit_failed' FROM silver_lines
              GROUP BY delivery_id, order_id, product_id, source_set HAVING count(*) > 1
    UNION ALL SELECT delivery_id, 4, 'audit_failed'
              FROM silver_lines ANTI JOIN silver_orders USING (delivery_id, order_id)
    UNION ALL SELECT delivery_id, 4, 'audit_failed'
              FROM silver_lines ANTI JOIN silver_catalog USING (delivery_id, product_id)
    UNION ALL SELECT delivery_id, 5, 'gold_failed' FROM mart_rows WHERE NOT is_valid
    UNION ALL SELECT delivery_id, 6, 'complete' FROM files
),
deliveries AS (SELECT delivery_id, arg_min(outcome, gate) AS outcome FROM failures GROUP BY ALL)
