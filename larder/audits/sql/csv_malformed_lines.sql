WITH $delivered_files
SELECT delivery_id, file_name, r.line_no, len(h.fields)::INT AS expected_fields,
       len(r.fields)::INT AS observed_fields, r.line_text
FROM records r JOIN headers h USING (delivery_id, file_name)
WHERE len(h.fields) <> len(r.fields)
