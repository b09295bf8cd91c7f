WITH $delivered_files, $delivered_text
SELECT * EXCLUDE (source_set) FROM text_lines
