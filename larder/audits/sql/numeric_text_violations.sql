WITH $text_cells
SELECT table_name, column_name, cell AS bad_value, count(*) AS row_count
FROM cells
WHERE column_name NOT IN ('eval_set', 'product_name', 'aisle', 'department')
  AND NOT regexp_full_match(cell, '[0-9]+(\.[0-9]+)?')
GROUP BY ALL
