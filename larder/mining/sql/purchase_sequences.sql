WITH $baskets,
buyers AS (SELECT count(DISTINCT user_id) AS total, greatest(5, total / 50) AS needed FROM baskets),
popular AS (
    SELECT user_id, product_id, basket_no FROM purchases, buyers
    QUALIFY count(DISTINCT user_id) OVER (PARTITION BY product_id) >= needed
),
spans AS (
    SELECT user_id, product_id, min(basket_no) AS first_no, max(basket_no) AS last_no
    FROM popular GROUP BY ALL
),
twos AS (
    SELECT user_id, a.product_id AS one, b.product_id AS two, min(basket_no) AS reached
    FROM spans a JOIN popular b USING (user_id), buyers
    WHERE basket_no > first_no
    GROUP BY user_id, one, two, needed
    QUALIFY count(*) OVER (PARTITION BY one, two) >= needed
),
followed AS (
    SELECT [one, two] AS product_ids, count(*) AS user_count FROM twos GROUP BY one, two
    UNION ALL
    SELECT [one, two, product_id], count(*) FROM twos JOIN spans USING (user_id)
    WHERE last_no > reached GROUP BY one, two, product_id
)
SELECT product_ids, user_count, user_count / total AS support
FROM followed, buyers WHERE user_count >= needed
