WITH $baskets
SELECT order_id, product_id, user_id, basket_no - 1 AS earlier_baskets,
       count(*) OVER (habit RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_purchases,
       count(*) OVER (habit RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_purchases,
       basket_no - lag(basket_no) OVER habit AS baskets_since_last,
       earlier_purchases / nullif(earlier_baskets, 0) AS purchase_rate
FROM purchases
WINDOW habit AS (PARTITION BY user_id, product_id ORDER BY basket_no)
