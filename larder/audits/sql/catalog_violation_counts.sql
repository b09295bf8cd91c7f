WITH $load_text, $silver,
rules AS (
    SELECT generate_subscripts(names, 1)::INT AS rule_no, unnest(names) AS column_name
    FROM (SELECT ['product_id', 'product_name', 'aisle_id', 'aisle', 'department_id', 'department',
                  '_ingestion_timestamp', '_source_file', 'product_id', 'aisle_id',
                  'department_id'] AS names)
),
verdicts AS (
    SELECT [product_id IS NULL, product_name IS NULL, aisle_id IS NULL, aisle IS NULL,
            department_id IS NULL, department IS NULL, _ingestion_timestamp IS NULL,
            _source_file IS NULL, product_id < 1, aisle_id < 1, department_id < 1] AS broken
    FROM checked_catalog
)
SELECT rule_no, if(rule_no <= 8, 'required', 'positive_id') AS rule_name, column_name,
       count(*) FILTER (broken[rule_no]) AS bad_rows,
       count(*) FILTER (list_position(broken, true) = rule_no) AS first_failures
FROM rules LEFT JOIN verdicts ON true
GROUP BY ALL
