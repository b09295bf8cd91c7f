SELECT floor(days_since_prior_order)::INT AS gap_days, count(DISTINCT order_id) AS order_count,
       count(*) / order_count AS mean_lines, avg((reordered = 1)::INT) AS reorder_share,
       1 - count(DISTINCT order_id) FILTER (reordered <> 1) / order_count AS only_reorders_share
FROM order_history JOIN order_products USING (order_id)
WHERE source_set = 'prior' AND days_since_prior_order BETWEEN 0 AND 30
GROUP BY gap_days
