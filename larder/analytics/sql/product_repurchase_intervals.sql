WITH $items, $timeline,
intervals AS (
    SELECT user_id, product_id,
           user_day - lag(user_day) OVER (PARTITION BY user_id, product_id ORDER BY sequence_no)
               AS gap
    FROM items JOIN timeline USING (order_id)
    QUALIFY gap IS NOT NULL
)
SELECT product_id, count(*) AS interval_count, count(DISTINCT user_id) AS user_count,
       avg(gap) AS mean_days, median(gap) AS median_days
FROM intervals
GROUP BY ALL
