WITH $delivered_files,
faults AS (
    SELECT delivery_id, file_name, 'wrong_header' AS status, line_no, line_text FROM headers
    UNION ALL
    SELECT delivery_id, file_name,
           CASE WHEN len(fields) <> len(names) THEN 'malformed'
                WHEN len(list_filter(
                    list_select(fields, numeric_fields),
                    lambda field: NOT regexp_full_match(field, '[0-9]+(\.[0-9]+)?'))) > 0
                THEN 'not_numeric' END,
           line_no, line_text
    FROM records JOIN layouts USING (file_name)
)
SELECT faults.*,
       row_number() OVER (PARTITION BY delivery_id, file_name ORDER BY line_no)::INT AS sample_no
FROM faults JOIN files USING (delivery_id, file_name)
WHERE status = load_status
QUALIFY sample_no <= 5
