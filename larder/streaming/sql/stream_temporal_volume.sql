WITH $load_text, $silver
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS order_count
FROM silver_orders GROUP BY ALL
