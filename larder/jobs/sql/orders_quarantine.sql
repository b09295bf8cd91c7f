WITH $load_text, $silver
SELECT original.order_id, original.user_id, original.eval_set, original.order_number,
       original.order_dow, original.order_hour_of_day, original.days_since_prior_order,
       _ingestion_timestamp, failed_rules
FROM checked_orders WHERE len(failed_rules) > 0
