WITH $load_text, $silver
SELECT original.order_id, original.product_id, original.add_to_cart_order, original.reordered,
       source_set, _ingestion_timestamp, failed_rules
FROM checked_lines WHERE len(failed_rules) > 0
