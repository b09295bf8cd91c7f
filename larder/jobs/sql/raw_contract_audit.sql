WITH $delivered_files
SELECT delivery_id, file_name, declared_rows, observed_rows, audit_status AS status FROM files
