WITH $stored_silver, $marts
SELECT retention_segment, count(*) AS user_count,
       sum(r.total_orders) / sum(sum(r.total_orders)) OVER () AS order_share,
       count(avg_basket_size) AS active_users, avg(avg_basket_size) AS mean_basket_size,
       median(avg_basket_size) AS median_basket_size, avg(reorder_rate) AS mean_reorder_rate
FROM retention_metrics r LEFT JOIN user_behavior USING (user_id)
GROUP BY retention_segment
