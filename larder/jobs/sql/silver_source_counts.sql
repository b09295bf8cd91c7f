WITH $load_text, $silver
SELECT source_set, count(*) AS line_count FROM silver_lines GROUP BY ALL
