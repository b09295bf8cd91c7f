WITH $load_text, $silver
SELECT * EXCLUDE (delivery_id, _source_file, original, failed_rules),
       if(len(failed_rules) = 0, 'silver', 'quarantine') AS destination
FROM checked_orders
