WITH $delivered_files, $delivered_text
SELECT * FROM text_products
