WITH $load_text, $silver
SELECT product_id, product_name, aisle_id, aisle, department_id, department, _ingestion_timestamp,
       _source_file
FROM silver_catalog
