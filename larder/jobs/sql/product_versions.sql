WITH $load_text, $silver,
observations AS (
    SELECT product_id, _ingestion_timestamp AS valid_from, product_name, aisle_id, department_id
    FROM (
        SELECT * FROM product_catalog
        UNION ALL BY NAME
        SELECT * FROM typed_products
        WHERE product_name IS NOT NULL AND product_id >= 1 AND aisle_id >= 1 AND department_id >= 1
    )
    QUALIFY row_number() OVER (
        PARTITION BY product_id, _ingestion_timestamp
        ORDER BY product_name DESC, aisle_id DESC, department_id DESC
    ) = 1
),
starts AS (
    SELECT * FROM observations
    QUALIFY (product_name, aisle_id, department_id) IS DISTINCT FROM
        lag((product_name, aisle_id, department_id))
            OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, (row_number() OVER product)::INT AS version_no, product_name, aisle_id,
       department_id, valid_from, lead(valid_from) OVER product AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW product AS (PARTITION BY product_id ORDER BY valid_from)
