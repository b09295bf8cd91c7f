WITH $text_cells,
frequencies AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       min(length(cell))::INT AS min_length,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM source_columns LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
