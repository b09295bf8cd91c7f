WITH $load_text, $silver,
rules AS (
    SELECT table_name, generate_subscripts(names, 1)::INT AS rule_no, unnest(names) AS rule_name
    FROM (VALUES
        ('raw_orders', ['required', 'eval_set', 'order_number', 'order_dow', 'order_hour',
                        'days_range', 'days_missing']),
        ('raw_order_products_prior', ['required', 'cart_position', 'reordered']),
        ('raw_order_products_train', ['required', 'cart_position', 'reordered'])
    ) AS listed(table_name, names)
),
verdicts(table_name, failed_rules) AS (
    SELECT 'raw_orders', failed_rules FROM checked_orders
    UNION ALL SELECT 'raw_order_products_' || source_set, failed_rules FROM checked_lines
)
SELECT table_name, rule_no, rule_name,
       count(*) FILTER (list_contains(failed_rules, rule_name)) AS bad_rows,
       count(*) FILTER (failed_rules[1] = rule_name) AS first_failures
FROM rules LEFT JOIN verdicts USING (table_name)
GROUP BY ALL
