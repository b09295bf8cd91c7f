-- The landing lines split into fields, and each required file's status.
layouts(file_name, table_name, names, numeric_fields) AS (
    VALUES
        ('orders.csv', 'orders',
         ['order_id', 'user_id', 'eval_set', 'order_number', 'order_dow', 'order_hour_of_day',
          'days_since_prior_order'], [1, 2, 4, 5, 6, 7]),
        ('order_products__prior.csv', 'order_products_prior',
         ['order_id', 'product_id', 'add_to_cart_order', 'reordered'], [1, 2, 3, 4]),
        ('order_products__train.csv', 'order_products_train',
         ['order_id', 'product_id', 'add_to_cart_order', 'reordered'], [1, 2, 3, 4]),
        ('products.csv', 'products',
         ['product_id', 'product_name', 'aisle_id', 'department_id'], [1, 3, 4]),
        ('aisles.csv', 'aisles', ['aisle_id', 'aisle'], [1]),
        ('departments.csv', 'departments', ['department_id', 'department'], [1])
),
placed_lines AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY delivery_id, file_name) AS is_header,
           is_header AND starts_with(line_text, chr(65279)) AS has_mark
    FROM landing_lines
),
split_lines AS (
    SELECT *,
           list_transform(
               regexp_extract_all(
                   ',' || if(has_mark, line_text[2:], line_text),
                   ',("(?:[^"]|""|"[^",])*"?|[^,]*)', 1),
               lambda field: nullif(
                   if(starts_with(field, '"'),
                      replace(regexp_extract(field, '^"((?:[^"]|""|"[^",])*)', 1), '""', '"'),
                      field),
                   '')
           ) AS fields
    FROM placed_lines
),
headers AS (SELECT * FROM split_lines WHERE is_header),
records AS (SELECT * FROM split_lines WHERE NOT is_header AND replace(line_text, ' ', '') <> ''),
record_faults AS (
    SELECT delivery_id, file_name, count(*) AS record_count,
           bool_or(len(fields) <> len(names)) AS is_malformed,
           bool_or(len(list_filter(
               list_select(fields, numeric_fields),
               lambda field: NOT regexp_full_match(field, '[0-9]+(\.[0-9]+)?'))) > 0) AS has_junk
    FROM records JOIN layouts USING (file_name)
    GROUP BY ALL
),
line_counts AS (
    SELECT delivery_id, file_name, count(*) - 1 AS observed_rows FROM landing_lines GROUP BY ALL
),
files AS (
    SELECT delivery_id, file_name, table_name, declared_rows, observed_rows,
           coalesce(record_count, 0) AS record_count,
           CASE WHEN fields IS NULL THEN 'missing_file'
                WHEN has_mark OR fields IS DISTINCT FROM names THEN 'wrong_header'
                WHEN declared_rows <> observed_rows THEN 'wrong_row_count'
                ELSE 'ok' END AS audit_status,
           CASE WHEN fields IS NULL THEN 'missing_file'
                WHEN fields IS DISTINCT FROM names THEN 'wrong_header'
                WHEN is_malformed THEN 'malformed'
                WHEN has_junk THEN 'not_numeric'
                ELSE 'loaded' END AS load_status
    FROM (SELECT * FROM (SELECT DISTINCT delivery_id FROM landing_lines), layouts)
    LEFT JOIN headers USING (delivery_id, file_name)
    LEFT JOIN line_counts USING (delivery_id, file_name)
    LEFT JOIN record_faults USING (delivery_id, file_name)
),
loaded_records AS (
    SELECT delivery_id, file_name, fields
    FROM records JOIN files USING (delivery_id, file_name)
    WHERE load_status = 'loaded'
)
