WITH $delivered_files
SELECT delivery_id, file_name, table_name, load_status AS status,
       if(load_status = 'loaded', record_count, 0) AS rows_written
FROM files
