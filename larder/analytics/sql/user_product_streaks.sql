WITH $baskets,
marked AS (
    SELECT *, lag(basket_no) OVER habit IS DISTINCT FROM basket_no - 1 AS starts_streak
    FROM purchases
    WINDOW habit AS (PARTITION BY user_id, product_id ORDER BY basket_no)
),
measured AS (
    SELECT *, basket_no + 1 - max(basket_no) FILTER (starts_streak) OVER habit AS run
    FROM marked
    WINDOW habit AS (PARTITION BY user_id, product_id ORDER BY basket_no)
)
SELECT user_id, product_id, count(*) AS basket_count,
       count(*) FILTER (starts_streak) AS streak_count, max(run) AS longest_streak,
       max(if(basket_no = user_baskets, run, 0)) AS current_streak
FROM measured
GROUP BY ALL
