-- The loaded records of each delivery as text tables. Follows delivered_files.
text_orders AS (
    SELECT delivery_id, fields[1] AS order_id, fields[2] AS user_id, fields[3] AS eval_set,
           fields[4] AS order_number, fields[5] AS order_dow, fields[6] AS order_hour_of_day,
           fields[7] AS days_since_prior_order, file_name AS _source_file
    FROM loaded_records WHERE file_name = 'orders.csv'
),
text_lines AS (
    SELECT delivery_id, fields[1] AS order_id, fields[2] AS product_id,
           fields[3] AS add_to_cart_order, fields[4] AS reordered, file_name AS _source_file,
           regexp_extract(file_name, 'prior|train') AS source_set
    FROM loaded_records WHERE starts_with(file_name, 'order_products')
),
text_products AS (
    SELECT delivery_id, fields[1] AS product_id, fields[2] AS product_name, fields[3] AS aisle_id,
           fields[4] AS department_id, file_name AS _source_file
    FROM loaded_records WHERE file_name = 'products.csv'
),
text_aisles AS (
    SELECT delivery_id, fields[1] AS aisle_id, fields[2] AS aisle
    FROM loaded_records WHERE file_name = 'aisles.csv'
),
text_departments AS (
    SELECT delivery_id, fields[1] AS department_id, fields[2] AS department
    FROM loaded_records WHERE file_name = 'departments.csv'
)
