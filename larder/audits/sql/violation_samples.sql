WITH $load_text, $silver,
violations AS (
    SELECT source_set, unnest(failed_rules) AS rule_name, original.order_id, original.product_id,
           original.add_to_cart_order, original.reordered
    FROM checked_lines
)
SELECT source_set, rule_name,
       row_number() OVER (
           PARTITION BY source_set, rule_name
           ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, add_to_cart_order NULLS FIRST,
                    reordered NULLS FIRST
       )::INT AS sample_no,
       count(*) OVER (PARTITION BY source_set, rule_name) AS bad_rows,
       order_id, product_id, add_to_cart_order, reordered
FROM violations
QUALIFY sample_no <= 5
