WITH $delivered_files, $delivered_text, $silver, $marts, $outcomes_of_deliveries
SELECT * EXCLUDE (outcome) FROM reorder_features JOIN deliveries USING (delivery_id)
WHERE outcome = 'complete'
